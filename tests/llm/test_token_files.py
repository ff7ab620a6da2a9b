"""Round-trip tests for bit-packed token files."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallybox.llm.bit_packing import (
    TokenFile,
    TokenFileWriter,
    min_bit_width,
    pack_bits,
    unpack_bits,
)
from tallybox.llm.token_files import read_token_files, write_token_files
from tallybox.llm.tokenizing import load_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    library_encoder,
    random_text,
)


@pytest.mark.parametrize("bits", [1, 3, 8, 15, 16, 17, 31, 32])
def test_ids_are_packed_contiguously(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(2**bits, size=20), [0, 2**bits - 1]
    )
    packed = pack_bits(ids, bits)
    assert int.from_bytes(packed, "little") == sum(
        int(token_id) << (bits * i) for i, token_id in enumerate(ids)
    )
    assert len(packed) == 3 * bits
    assert unpack_bits(packed, bits)[: len(ids)].tolist() == ids.tolist()


def test_bit_width_is_minimal_and_overflow_is_rejected():
    assert [min_bit_width(n) for n in (1, 2, 3, 32_000, 32_768, 32_769)] == [
        1,
        1,
        2,
        15,
        15,
        16,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


def test_token_file_supports_random_access():
    ids = np.arange(100, 130)
    sink = pa.BufferOutputStream()
    writer = TokenFileWriter(sink, 11)
    writer.add_block(pa.array([7, None]), ids[:13], np.array([0, 4, 13]))
    writer.add_block(pa.array([9]), ids[13:], np.array([0, 17]))
    writer.finish()
    content = sink.getvalue()
    token_file = TokenFile(pa.BufferReader(content))
    assert token_file.doc_ids.to_pylist() == [7, None, 9]
    assert token_file.document(1).tolist() == ids[4:13].tolist()
    for start in range(31):
        for stop in range(start, 31):
            assert token_file.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        token_file.read(0, 31)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize(
    "name, bits", [("word_bpe_49k.json", 16), ("piece_bpe_32k.model", 15)]
)
def test_round_trip_orders_documents_by_id(spark, settings, tmp_path, name, bits):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (None, "no id"),
        (-5, random_text(1, 30_000)),
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a"),
        (20, "a"),
        (20, "b"),
    ]
    rows += [(100 + n, random_text(n, n)) for n in range(60)]
    docs_df = make_documents_df(spark, rows[::-1]).withColumn("start", F.lit("stale"))
    write_token_files(
        docs_df, str(tmp_path), load_tokenizer(name), end_id=1, tokens_per_file=2000
    )

    actual_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    offset = 0
    for row, (doc_id, text) in zip(actual_rows, rows, strict=True):
        expected_ids = [*library_encoder(name)(text), 1]
        assert (row.doc_id, row.start, row.n_tokens) == (
            doc_id,
            offset,
            len(expected_ids),
        )
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected_ids
        offset += len(expected_ids)
    files = list(tmp_path.glob("*.tokens"))
    assert len(files) > 4
    assert sum(file.stat().st_size for file in files) < 1.02 * offset * bits / 8


def test_empty_input_writes_no_token_files_and_overwrite_is_rejected(spark, tmp_path):
    tokenizer = load_tokenizer("word_bpe_49k.json")
    write_token_files(make_documents_df(spark, []), str(tmp_path), tokenizer, end_id=1)
    with pytest.raises(FileExistsError, match="already exists"):
        write_token_files(
            make_documents_df(spark, [(1, "late")]), str(tmp_path), tokenizer, end_id=1
        )
    assert read_token_files(spark, str(tmp_path)).count() == 0
    assert not list(tmp_path.glob("*.tokens"))
