"""Batch top-k vector search over a corpus, in tiles of bounded size.

Corpus rows and queries are hash-partitioned into blocks by id, so duplicate vectors do not cause skew.
Each pair of a query block and a row block forms a tile, which returns only its top k hits per query.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallybox.session import checkpoint

ROWS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4096


class Vectors(NamedTuple):
    """Vectors of the same dimension, stored as matrix rows in ascending order of their ``ids``."""

    ids: np.ndarray
    matrix: np.ndarray


class Hits(NamedTuple):
    """Scored (query, row) pairs, identified by their indices within the tile."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with an id and only finite components, deduplicated by id."""
    typed_vectors = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    # Also rejects NaN (greater than infinity in Spark) and null components (the predicate evaluates to null).
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    valid_vectors = typed_vectors.where(F.isnotnull("vec_id") & is_finite)
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def search_in_tiles(
    queries: DataFrame,
    corpus: DataFrame,
    search: Callable[[Vectors, Vectors], Hits],
    k: int,
    score_type: pa.DataType,
    rows_per_block: int,
    queries_per_block: int,
) -> DataFrame:
    """Run ``search`` on every tile and merge the top k hits: ``query_id``, ``rank``, ``vec_id`` and ``score``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )

    def search_tile(tile_queries: pa.Table, tile_rows: pa.Table) -> pa.Table:
        results = [schema.empty_table()]
        rows_by_dimension = _group_by_dimension(tile_rows)
        for dimension, query_vecs in _group_by_dimension(tile_queries).items():
            if row_vecs := rows_by_dimension.get(dimension):
                hits = search(query_vecs, row_vecs)
                results.append(
                    pa.table(
                        [
                            query_vecs.ids[hits.queries],
                            row_vecs.ids[hits.rows],
                            hits.scores,
                        ],
                        schema=schema,
                    )
                )
        return pa.concat_tables(results)

    queries = checkpoint(filter_valid_vectors(queries))
    corpus = checkpoint(filter_valid_vectors(corpus))
    n_query_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    n_row_blocks = max(
        math.ceil(parallelism / n_query_blocks),
        math.ceil(corpus.count() / rows_per_block),
    )

    def assign_block(n_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")

    def explode_blocks(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    tile_key = ["query_block", "row_block"]
    query_blocks = queries.withColumn(
        "query_block", assign_block(n_query_blocks)
    ).withColumn("row_block", explode_blocks(n_row_blocks))
    row_blocks = corpus.withColumn(
        "query_block", explode_blocks(n_query_blocks)
    ).withColumn("row_block", assign_block(n_row_blocks))
    hits = (
        query_blocks.groupBy(tile_key)
        .cogroup(row_blocks.groupBy(tile_key))
        .applyInArrow(search_tile, from_arrow_schema(schema))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def recall(retrieved: DataFrame, expected: DataFrame) -> float:
    """Return the fraction of expected (``query_id``, ``vec_id``) pairs retrieved, or 1 if none are expected."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1).alias("hit"))
    pairs = expected.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    return pairs.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _group_by_dimension(table: pa.Table) -> dict[int, Vectors]:
    if not len(table):
        return {}
    table = table.sort_by("vec_id")
    dimensions = pc.list_value_length(table["embedding"])
    groups = {}
    for dimension in pc.unique(dimensions).to_pylist():
        group = table.filter(pc.equal(dimensions, dimension))
        components = pc.list_flatten(group["embedding"]).to_numpy()
        groups[dimension] = Vectors(
            group["vec_id"].to_numpy(), components.reshape(len(group), dimension)
        )
    return groups
