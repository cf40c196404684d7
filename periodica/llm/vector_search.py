"""Exact top-k search by inner product, as columnar branch and bound.

Components are scaled to integers, so scores are exact. Vectors lie in vertical layout: one
row for each dimension, dimensions with the greatest mass first. Scores grow block by block
of dimensions for all queries of a task at once. What the dimensions still to come can add
is bounded by the lengths of both vectors there (Cauchy-Schwarz), and a candidate stays
only while its score so far plus that bound reaches the k-th best score found.

Queries and candidates are dealt into blocks, and each task holds one block of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 256
TOP = 5
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 2048
DIMENSION_BLOCK = 16
EXACT = 2.0**53         # doubles hold all integers below
LONG = (-2**63, 2**63 - 1)
LARGEST = 2.0**500      # greater components count as this; their scores leave the range of a long anyway


def in_range(scores: np.ndarray) -> np.ndarray:
    """``scores`` with those outside the range of a long moved to its ends."""
    return np.clip(scores, *LONG)


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                 top: int) -> Iterator[tuple[int, int, int]]:
    """``(query id, row id, score)`` of the ``top`` best rows of each query, ties to smaller ids.

    Bounds allow for rounding. Where a sum may exceed the integers that doubles hold exactly,
    the rows that remain are scored again in whole numbers.
    """
    order = np.argsort(-np.abs(rows).sum(axis=0), kind="stable")
    queries, rows = queries[:, order], np.ascontiguousarray(rows[:, order].T)
    cuts = list(range(0, len(rows), DIMENSION_BLOCK))
    rest = [(np.sqrt((queries[:, c:]**2).sum(axis=1)), np.sqrt((rows[c:]**2).sum(axis=0))) for c in cuts]
    first = queries[:, :DIMENSION_BLOCK] @ rows[:DIMENSION_BLOCK]
    for k, query in enumerate(queries):
        alive = np.flatnonzero(row_ids != query_ids[k])
        scores, largest = first[k, alive], rest[0][0][k] * rest[0][1][alive]
        error = largest * len(rows) * 2.0**-51
        for cut, (query_mass, row_mass) in zip([*cuts[1:], len(rows)], [*rest[1:], (None, None)], strict=True):
            ahead = error + (0 if query_mass is None else query_mass[k] * row_mass[alive] * (1 + 1e-9) + 1)
            if len(alive) > top:
                likely = np.argpartition(-(scores + ahead), top - 1)[:top]
                reached = (query[cut:] @ rows[cut:, alive[likely]] + scores[likely] - error[likely]).min()
                stays = in_range(scores + ahead) >= in_range(reached)
                alive, scores, error, largest = alive[stays], scores[stays], error[stays], largest[stays]
            scores = scores + query[cut:cut + DIMENSION_BLOCK] @ rows[cut:cut + DIMENSION_BLOCK, alive]
        if largest.max(initial=0) >= EXACT:
            whole = [int(x) for x in query]
            scores = np.array([min(max(sum(x * int(y) for x, y in zip(whole, rows[:, row], strict=True)), LONG[0]), LONG[1])
                               for row in alive], object)
        for best in sorted(range(len(alive)), key=lambda n: (-scores[n], row_ids[alive[n]]))[:top]:
            yield int(query_ids[k]), int(row_ids[alive[best]]), int(scores[best])


def nearest(vectors: DataFrame, is_query, top: int = TOP) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``top`` rows nearest to each query row.

    Each component ``x`` counts as ``floor(256 * x)``, and the score is the inner product.
    A row is never its own result, nor is any row of the same ``vec_id``; ties go to the
    smaller ``vec_id``, and repeated rows are results each for itself. Vectors that are null
    or empty, or hold null or non-finite components, take no part; vectors of different
    lengths are not compared. A score outside the range of a long counts as the nearer end of
    it. Other columns are ignored.
    """
    def whole(x):
        y = x.cast("double") * SCALE
        return F.when(F.abs(y) < EXACT, F.floor(y).cast("double")).otherwise(F.greatest(F.least(y, F.lit(LARGEST)), F.lit(-LARGEST)))

    scaled = F.transform("embedding", whole)
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = (vectors.where(F.col("vec_id").isNotNull() & sound & (F.size("embedding") > 0))
            .select(F.col("vec_id").cast("long"), scaled.alias("v"), F.size("embedding").alias("length"),
                    is_query.alias("is_query")))
    counts = rows.agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries")).first()
    query_blocks = -(-counts["queries"] // QUERY_BLOCK) or 1
    row_blocks = -(-counts["n"] // CANDIDATE_BLOCK) or 1
    own = F.xxhash64("vec_id", F.hash("v"))

    def cells(own_block, others, own_first):
        pair = (lambda k: F.struct(own_block.alias("q"), k.alias("r"))) if own_first else \
            (lambda k: F.struct(k.alias("q"), own_block.alias("r")))
        return F.explode(F.transform(F.sequence(F.lit(0), F.lit(others - 1)), pair)).alias("cell")

    asked = rows.where("is_query").select(
        "vec_id", "v", "length", F.lit(True).alias("asks"),
        cells(F.pmod(own, F.lit(query_blocks)).cast("int"), row_blocks, True))
    held = rows.select("vec_id", "v", "length", F.lit(False).alias("asks"),
                       cells(F.pmod(own, F.lit(row_blocks)).cast("int"), query_blocks, False))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        values, ids = np.stack(group["v"].to_numpy()), group["vec_id"].to_numpy()
        found = search_block(values[asks], ids[asks], values[~asks], ids[~asks], top)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    best = (asked.unionByName(held).groupBy("cell", "length")
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows of ``embeddings`` nearest to every row whose id is divisible by 50."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
