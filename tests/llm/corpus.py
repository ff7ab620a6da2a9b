"""Small synthetic test corpora and reference implementations of the operators' shared helpers."""

import os
import random
import re
from functools import cache
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers

# Covers empty text, whitespace variants, combining marks, special tokens and text without spaces.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  Two  Words ",
    "tab\tfeed\vform\freturn\rline\nend",
    "no break em\u0085next\x1cfile\x00null",
    "ÉTÉ été İstanbul ΟΔΟΣ é ́a 漢字かな 🙂",
    "it's <|endoftext|> a<|startoftext|>b <s> </s> <unk> ▁ ▁▁x 12345 3.14 we'll",
    "x" * 20_000,
]


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words_of(text):
    return tokenize(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def random_words(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def random_text(seed, n_words):
    return " ".join(random_words(seed, n_words))


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` pairs."""
    ids, texts = zip(*rows) if (rows := list(rows)) else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


@cache
def library_encoder(file_name):
    """Return a reference encoder that passes the full text directly to the tokenizer library."""
    path = str(Path(os.environ["TOKENIZER_DIR"], file_name))
    if file_name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: processor.encode(text or "")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
