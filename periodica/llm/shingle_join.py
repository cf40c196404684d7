"""Exact similarity join of documents on three-word shingles, by partitioning the shingles.

Two sets that share 90 % of their union differ in few shingles, at most U for sets up to a
given size. All possible shingles are dealt into segments by their hash. When there are more
segments than U, two similar sets agree in at least one of them. When they may differ by one
shingle in some segments, fewer segments do: each such segment counts twice.

1. Sets fall into bands by size, and each band has segments of its own. A set near the upper
   end of its band joins the next band as well, since its partners may be there.
2. A set is indexed under its part of every segment. In some segments it is also indexed under
   that part without one of its shingles, for each of them. How many segments there are, and
   how many have such neighbourhoods, minimises the cost expected for the band: rows written
   and chance meetings, which grow with the number of its sets.
3. Sets that meet under an index key are compared by parities of their hashed shingles, which
   can only understate the difference. What remains is compared on whole shingle sets.

Documents with equal sets are one class from the start, and only classes are indexed. Groups
that meet are compared in cells of bounded size.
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

SHINGLE_WORDS = 3
LINK_PERCENT = 90       # least share of the union, in percent, that links two documents
BAND_RATIO = 1.4        # size of the largest set of a band over that of the smallest
LARGEST_SET = 1 << 40
AGREEMENT = 0.2         # chance taken for a shingle of one text to be in an unrelated one of its band
PARITY_BITS = 1024


def band_floors() -> np.ndarray:
    """The smallest set size of every band."""
    floors = [1]
    while floors[-1] <= LARGEST_SET:
        floors.append(max(floors[-1] + 1, int(floors[-1] * BAND_RATIO)))
    return np.array(floors, np.int64)


FLOORS = band_floors()


def most_different(size_a, size_b, link_percent: int):
    """The most shingles that only one of two linked sets has."""
    return (size_a + size_b) * (100 - link_percent) // (100 + link_percent)


def bands_of(size: int, link_percent: int) -> range:
    """The band of a set, and further ones that hold larger sets it can be linked with."""
    own, reach = np.searchsorted(FLOORS, (size, size * 100 // link_percent), "right")
    return range(int(own) - 1, int(reach))


def allocation(band: int, n_sets: int, link_percent: int) -> tuple[int, int]:
    """The number of segments of a band, and of those indexed with neighbourhoods.

    A segment where linked sets are found if equal counts once, one where they may differ by a
    shingle counts twice, and together they must exceed the shingles in which such sets differ.
    """
    low, high = float(FLOORS[band]), float(FLOORS[band + 1] - 1)
    needed = int(most_different(high, high, link_percent)) + 1
    segments = np.arange(-(-needed // 2), needed + 1, dtype=np.float64)
    doubled = needed - segments
    fill = low / segments
    rows = segments + doubled * high / segments
    strangers = (segments - doubled) * AGREEMENT**fill + doubled * (fill + 1) * AGREEMENT**np.maximum(fill - 1, 0)
    best = int(np.argmin(rows + n_sets * strangers))
    return int(segments[best]), int(doubled[best])


def index_keys(shingles: np.ndarray, band: int, segments: int, doubled: int) -> np.ndarray:
    """Hashes of a set's part of every segment, and of the parts without one shingle."""
    segment = (shingles % np.uint64(segments)).astype(np.int64)
    order = np.argsort(segment, kind="stable")
    segment, mixed = segment[order], scramble(shingles[order] + np.uint64(band))
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
    ends = np.searchsorted(segment, np.arange(segments + 1))
    sums = running[ends[1:]] - running[ends[:-1]]
    less = int(ends[doubled])
    places = np.concatenate([np.arange(segments), segment[:less]]).astype(np.uint64)
    sums = np.concatenate([sums, sums[segment[:less]] - mixed[:less]])
    return np.unique(scramble(sums + scramble(places * np.uint64(len(FLOORS)) + np.uint64(band)))).view(np.int64)


def keys_of(shingles: np.ndarray, allocations: dict[int, tuple[int, int]], link_percent: int) -> np.ndarray:
    """Index keys of a set in its own band and, if it can have partners there, in the next."""
    found = [index_keys(shingles, band, *allocations[band]) for band in bands_of(len(shingles), link_percent)
             if band in allocations]
    return np.concatenate(found) if found else np.empty(0, np.int64)


def parities(shingles: np.ndarray) -> bytes:
    """For each of 1024 slots, whether an odd number of shingles falls into it."""
    return np.packbits(np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=PARITY_BITS) & 1).tobytes()


def possibly_linked(sizes: np.ndarray, held: list[bytes], link_percent: int) -> np.ndarray:
    """Which sets may be linked: all that are, and few that differ in more shingles."""
    bits = np.frombuffer(b"".join(held), np.uint64).reshape(len(sizes), -1)
    near = np.zeros((len(sizes), len(sizes)), bool)
    for k in range(len(sizes) - 1):
        differ = np.bitwise_count(bits[k] ^ bits[k + 1:]).sum(axis=1, dtype=np.int64)
        near[k, k + 1:] = differ <= most_different(sizes[k], sizes[k + 1:], link_percent)
    return near | near.T


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = (shingle_hashes(words_of(text.as_py()), SHINGLE_WORDS) for text in batch.column("text"))
        rows = [(len(s), int(s.sum(dtype=np.uint64).astype(np.int64)),
                 int(scramble(s).sum(dtype=np.uint64).astype(np.int64))) for s in sets]
        columns = [pa.array([row[k] for row in rows], pa.int64()) for k in range(3)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                         names=["doc_id", "n_shingles", "print_a", "print_b"])


def _index(allocations: dict[int, tuple[int, int]], link_percent: int):
    """A function for ``mapInArrow``: index keys and parities of every text."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, held = [], [], []
            for text in batch.column("text"):
                shingles = shingle_hashes(words_of(text.as_py()), SHINGLE_WORDS)
                sizes.append(len(shingles))
                keys.append(keys_of(shingles, allocations, link_percent))
                held.append(parities(shingles))
            offsets = np.cumsum([0, *map(len, keys)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(keys), pa.int64())),
                 pa.array(held, pa.binary())], names=["doc_id", "n_shingles", "keys", "parities"])

    return index


def band_allocations(classes: DataFrame, link_percent: int) -> dict[int, tuple[int, int]]:
    """Segments of every band in which sets that differ can be linked; the driver gets a row a band."""
    bounds = F.array(*[F.lit(int(floor)) for floor in FLOORS])
    band = F.size(F.filter(bounds, lambda floor: floor <= F.col("n_shingles"))) - 1
    counts = {row["band"]: row["n"] for row in classes.groupBy(band.alias("band")).agg(F.count("*").alias("n")).collect()}
    reached = {band for own in counts for band in bands_of(int(FLOORS[own + 1]) - 1, link_percent)}
    largest = {band: int(FLOORS[band + 1]) - 1 for band in reached}
    return {band: allocation(band, counts.get(band, 0) + counts.get(band - 1, 0), link_percent)
            for band, size in largest.items() if most_different(size, size, link_percent)}


def similar_sets(docs: DataFrame, link_percent: int = LINK_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    Documents that share ``link_percent`` of their three-word shingles or more are linked, and
    ``component_id`` is the smallest ``doc_id`` that links reach. A text of one or two words is
    one shingle; null and blank texts have none and are linked with nothing. Rows that share a
    ``doc_id`` count as one document. A row without ``doc_id`` joins no group, and its
    ``component_id`` is null. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    described = cut_lineage(texts.mapInArrow(_describe, "doc_id long, n_shingles long, print_a long, print_b long"))
    prints = ["n_shingles", "print_a", "print_b"]
    classes = cut_lineage(described.where("n_shingles > 0 AND doc_id IS NOT NULL")
                          .groupBy(*prints).agg(F.min("doc_id").alias("doc_id")))

    texts = texts.where("text IS NOT NULL AND doc_id IS NOT NULL")
    indexed = cut_lineage(sieve(texts, classes, "doc_id").mapInArrow(
        _index(band_allocations(classes, link_percent), link_percent),
        "doc_id long, n_shingles long, keys array<long>, parities binary"))
    keyed = indexed.select("doc_id", F.explode("keys").alias("key"))
    # Many keys of a group have the same holders; one of these is enough.
    holder = F.xxhash64("doc_id")
    shared = (keyed.groupBy("key").agg(F.count("*").alias("size"), F.bit_xor(holder).alias("holders"),
                                       F.sum(F.pmod(holder, F.lit(1 << 31))).alias("total"))
              .where("size > 1").groupBy("size", "holders", "total").agg(F.min("key").alias("key")))
    meetings = cut_lineage(shared.select("key", "size"))
    met = sieve(keyed, meetings, "key").join(meetings, "key").join(indexed.drop("keys"), "doc_id")
    possible = in_cells(met, "key", "size").mapInArrow(links_within(lambda ids, rows: possibly_linked(
        rows.column("n_shingles").to_numpy(), rows.column("parities").to_pylist(), link_percent)), "a long, b long")

    families = connected_components(possible).withColumnRenamed("node", "doc_id")
    sizes = families.groupBy("component").agg(F.count("*").alias("size"))
    compared = in_cells(families.join(sizes, "component").join(sieve(texts, families, "doc_id"), "doc_id"),
                        "component", "size")
    links = compared.mapInArrow(links_within(lambda ids, rows: linked_texts(
        rows.column("text").to_pylist(), link_percent, SHINGLE_WORDS)), "a long, b long")

    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    found = classes.join(groups, "doc_id", "left").select(*prints, F.coalesce("component", "doc_id").alias("_found"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_found", "doc_id"))
    return described.join(found, prints, "left").select("doc_id", "n_shingles", component.alias("component_id"))


def document_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the ``documents`` table whose texts share 90 % of their three-word shingles."""
    return similar_sets(spark.read.parquet(f"{folder}/documents.parquet"))
