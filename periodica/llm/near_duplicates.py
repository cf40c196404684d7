"""Groups of near-duplicate documents, found with SetSketch registers.

A document is the set of its distinct five-word shingles. Two documents are linked when
their sets share a given part of their union (85 % unless stated), and linked documents
form groups.

1. Each set is sketched into registers: minima of hashed shingles, held as exponentially
   spaced truncated levels. Documents with equal sets become one class at once.
2. Bands of register values deal the classes into buckets. Inside a bucket the registers of
   two classes give the likelihood of their similarity; pairs below the link threshold by
   a wide margin are passed over. The rest form candidate groups.
3. Inside a candidate group every pair is compared on full shingle sets, and only confirmed
   links make the final groups.

Buckets and candidate groups of any size are compared in cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodica.llm.cells import in_cells, linked_texts, links_within
from periodica.llm.components import connected_components
from periodica.llm.words import scramble, shingle_hashes, words_of
from periodica.operators.sieve import sieve
from periodica.session import cut_lineage

LINK_PERCENT = 85       # least share of the union, in percent, that links two documents
REGISTERS = 144
BASE = 1.2              # ratio of neighbouring register levels
RATE = 20.0             # rate of the exponential law behind the levels
TOP_LEVEL = 255         # levels are cut off at 0 and here
MISSED = 5e-6           # accepted chance that two documents at the threshold share no band
PASS_OVER_ERRORS = 4.7  # standard errors under the threshold from which on pairs are passed over

_SEEDS = np.random.default_rng(20_240).integers(1, 2**63, (2, REGISTERS), dtype=np.uint64)
_FACTORS, _SHIFTS = _SEEDS[0] * np.uint64(2) + np.uint64(1), _SEEDS[1]


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set of hashed shingles; sketches merge by maximum."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 256):      # few enough to stay in the processor's cache
        part = shingles[start:start + 256, None] * _FACTORS
        part += _SHIFTS
        np.minimum(least, part.min(axis=0), out=least)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64 * (1 - 1e-16)) / RATE
    levels = np.floor(1 - np.log(np.maximum(exponential, 1e-300)) / np.log(BASE))
    return np.clip(levels, 0, TOP_LEVEL).astype(np.uint8)


def pass_over_below(link_percent: int) -> float:
    """Estimated similarity under which two documents are not compared."""
    link = link_percent / 100
    return link - PASS_OVER_ERRORS * (link * (1 - link) / REGISTERS) ** 0.5


def band_size(link_percent: int) -> int:
    """The most registers a band can have for pairs at the threshold to share one nearly surely."""
    differ = -2 * np.log1p(-(1 - link_percent / 100) / 2 * (BASE - 1) / BASE) / np.log(BASE)
    sizes = range(REGISTERS, 1, -1)
    return next((n for n in sizes if (1 - (1 - differ) ** n) ** (REGISTERS // n) <= MISSED), 1)


def likely_similar(above, below, size_a, size_b, least: float):
    """Whether the most likely Jaccard similarity is ``least`` or more.

    ``above`` and ``below`` count the registers in which the first sketch is larger and
    smaller. The log-likelihood is concave in the similarity, so its slope at ``least``
    tells on which side its maximum lies.
    """
    u = size_a / (size_a + size_b)
    v = 1 - u
    x, y = u - v * least, v - u * least
    possible = (x > 0) & (y > 0)
    x, y = np.where(possible, x, 0.5), np.where(possible, y, 0.5)
    shrink, log_base = (BASE - 1) / BASE, np.log(BASE)
    p, q = -np.log1p(-x * shrink) / log_base, -np.log1p(-y * shrink) / log_base
    dp, dq = shrink / (1 - x * shrink) / log_base, shrink / (1 - y * shrink) / log_base
    equal = REGISTERS - above - below
    slope = equal * (v * dp + u * dq) / (1 - p - q) - above * v * dp / p - below * u * dq / q
    return possible & (slope >= 0)


def similar_sketches(ids: np.ndarray, sizes: np.ndarray, sketches: list[bytes], least: float) -> np.ndarray:
    levels = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(ids), REGISTERS)
    near = np.zeros((len(ids), len(ids)), bool)
    for k in range(len(ids) - 1):
        above = (levels[k] > levels[k + 1:]).sum(axis=1)
        below = (levels[k] < levels[k + 1:]).sum(axis=1)
        near[k, k + 1:] = likely_similar(above, below, sizes[k], sizes[k + 1:], least)
    return near | near.T


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, sums, others, sketches = [], [], [], []
        for text in batch.column("text"):
            shingles = shingle_hashes(words_of(text.as_py()))
            counts.append(len(shingles))
            sums.append(int(shingles.sum(dtype=np.uint64).astype(np.int64)))
            others.append(int(scramble(shingles).sum(dtype=np.uint64).astype(np.int64)))
            sketches.append(registers_of(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(sums, pa.int64()),
             pa.array(others, pa.int64()), pa.array(sketches, pa.binary())],
            names=["doc_id", "n_shingles", "print_a", "print_b", "registers"])


def near_duplicate_groups(docs: DataFrame, link_percent: int = LINK_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Documents that share ``link_percent`` of their shingles or more are linked.

    ``component_id`` is the smallest ``doc_id`` that links reach, and ``kept`` marks that
    document. Null and blank texts have no shingles and are linked with nothing. Rows that
    share a ``doc_id`` count as one document. A row without ``doc_id`` joins no group: its
    ``component_id`` is null and it is kept. Other columns are ignored.
    """
    sketched = cut_lineage(docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        _sketch, "doc_id long, n_shingles long, print_a long, print_b long, registers binary"))
    prints = ["n_shingles", "print_a", "print_b"]
    grouped = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = cut_lineage(grouped.groupBy(*prints).agg(
        F.min("doc_id").alias("class_id"), F.any_value("registers").alias("registers")))
    members = classes.select(F.col("class_id").alias("doc_id"), "n_shingles", "registers")

    size, least = band_size(link_percent), pass_over_below(link_percent)
    band = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // size - 1)), lambda k: F.xxhash64(
        k, F.substring("registers", k * size + 1, F.lit(size))))
    banded = members.select("doc_id", F.explode(band).alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    candidates = in_cells(banded.join(buckets, "bucket").join(members, "doc_id"), "bucket", "size")
    likely = candidates.mapInArrow(links_within(lambda ids, rows: similar_sketches(
        ids, rows.column("n_shingles").to_numpy(), rows.column("registers").to_pylist(), least)),
        "a long, b long")

    families = connected_components(likely).withColumnRenamed("node", "doc_id")
    sizes = families.groupBy("component").agg(F.count("*").alias("size"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL")
    compared = in_cells(
        families.join(sizes, "component").join(sieve(texts, families, "doc_id"), "doc_id"),
        "component", "size")
    confirmed = compared.mapInArrow(links_within(lambda ids, rows: linked_texts(
        rows.column("text").to_pylist(), link_percent)), "a long, b long")

    groups = connected_components(confirmed).withColumnRenamed("node", "class_id")
    found = classes.select(*prints, "class_id").join(groups, "class_id", "left").select(
        *prints, F.coalesce("component", "class_id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (sketched.drop("registers").join(found, prints, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, link_percent: int = LINK_PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, with all columns.

    Of rows that share a ``doc_id`` all stay or go together.
    """
    dropped = (near_duplicate_groups(docs, link_percent).where("NOT kept")
               .select(F.col("doc_id").alias("_dropped")).distinct())
    return docs.join(dropped, docs["doc_id"].cast("long") == F.col("_dropped"), "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
