"""Bounded samples of labelled documents, and stable folds, for the trained operators."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodica.llm.words import scramble, shingle_hashes, words_of

_SLOTS = 6              # minima of hashed shingles that are compared between two texts


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``; null without id."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> list:
    """``(text, label)`` rows: at most ``per_label`` documents of each label, on the driver.

    Documents are taken in the order of a hash of their id, so the sample is stable and
    independent of how the tables are partitioned. Null labels and texts are left out, and
    a document with several labels counts with the largest. Labels are taken to be few, so
    the chosen ids are a small table that is sent to every task.
    """
    one = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
           .groupBy(F.col("doc_id").alias("_id")).agg(F.max(label).alias("_label")))
    order = Window.partitionBy("_label").orderBy(F.xxhash64("_id"), "_id")
    chosen = one.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_label)
    rows = (docs.select("doc_id", "text").where("text IS NOT NULL")
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "_label"))
    return sorted((row[0], row[1]) for row in rows.collect())


def distinct_texts(rows: list) -> list:
    """The rows of a sample without near copies of earlier rows.

    A passage that was copied many times would else pass for common usage. Two texts count as
    copies when two of six min-hash values agree.
    """
    holders: defaultdict[tuple[int, int], list[int]] = defaultdict(list)
    kept = []
    for row in rows:
        shingles = shingle_hashes(words_of(row[0]))
        if not len(shingles):
            continue
        minima = [(k, int(scramble(shingles + np.uint64(k)).min())) for k in range(_SLOTS)]
        shared = Counter(other for value in minima for other in holders.get(value, ()))
        if max(shared.values(), default=0) < 2:
            for value in minima:
                holders[value].append(len(kept))
            kept.append(row)
    return kept
