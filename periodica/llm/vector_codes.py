"""Compression of vectors to one code byte for each part, by codebooks learned from all of them.

Components are scaled to integers, so codes and errors are exact and do not depend on how the
table is partitioned. Every vector is cut into equal parts, and each part position has its own
codebook. In every learning round all parts are assigned to their nearest entry, and each entry
moves to the mean of its parts.

Finding the nearest entry is memoised by grid cells. A part falls into a coarse cell, whose
hash looks up the entries that can be nearest to some point of the cell: those not farther
from the cell's nearest point than another entry is from its farthest one. Only these are
compared with the part itself. Each task keeps its own cells, a bounded number of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodica.llm.words import scramble
from periodica.session import cut_lineage

SCALE = 256
PARTS = 16
ENTRIES = 64            # entries of a codebook, at most 256 so that a code fits two hex digits
ROUNDS = 2
CELLS_ACROSS = 8        # cells between the smallest and the largest entry of a codebook
CELLS_KEPT = 1 << 15    # cells a task remembers for each part position
PLAIN_LIMIT = 1 << 20   # scaled components up to this size are computed as 64-bit integers
LIMB = 40               # sums travel in pieces of so many bits, which no number of rows overflows
LARGEST_LONG = 2**63 - 1


def scaled(values: np.ndarray) -> np.ndarray:
    """``floor(256 * x)`` exactly: 64-bit integers, or Python integers if one is large."""
    if not values.size or np.abs(values).max() < PLAIN_LIMIT / SCALE:
        return np.floor(values * SCALE).astype(np.int64)
    whole = [(Fraction(x) * SCALE).__floor__() for x in values.ravel().tolist()]
    return np.array(whole, object).reshape(values.shape)


class Codebook:
    """The entries of one part position, and the candidates of the grid cells seen so far."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        spread = int(entries.max() - entries.min()) if entries.size else 0
        self.width = max(1, spread // CELLS_ACROSS)
        self.known: dict[int, int] = {}
        self.corners: list[np.ndarray] = []
        self.near: list[np.ndarray] = []

    def candidates(self, corner: np.ndarray) -> np.ndarray:
        """Which entries can be nearest to a point of the cell that starts at ``corner``."""
        below, above = corner - self.entries, self.entries - (corner + self.width - 1)
        closest = np.maximum(np.maximum(below, above), 0)
        farthest = np.maximum(np.abs(below), np.abs(above))
        return (closest**2).sum(axis=1) <= (farthest**2).sum(axis=1).min()

    def cells_of(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's cell, as a number into ``near``, and whether the cell is surely its own."""
        corners = parts // self.width
        hashes = np.zeros(len(parts), np.uint64)
        for column in np.ascontiguousarray(corners.T.astype(np.float64)).view(np.uint64):
            hashes = scramble(hashes + column)
        keys, first, cell = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.near) + len(keys) > CELLS_KEPT:
            self.known, self.corners, self.near = {}, [], []
        for key, row in zip(keys.tolist(), first.tolist(), strict=True):
            if key not in self.known:
                self.known[key] = len(self.near)
                self.corners.append(corners[row])
                self.near.append(self.candidates(corners[row] * self.width))
        places = np.array([self.known[key] for key in keys.tolist()], np.int64)
        remembered = np.stack([self.corners[place] for place in places])
        return places[cell], (remembered[cell] == corners).all(axis=1)

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, ties to the lower index, and its squared distance."""
        if not parts.shape[1]:
            return np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        if self.entries.dtype == object:
            parts = parts.astype(object)
        cells, sure = self.cells_of(parts)
        used, cell = np.unique(cells, return_inverse=True)
        compared = np.stack([self.near[k] for k in used])[cell]
        compared[~sure] = True      # two cells share a hash: compare with every entry
        row, entry = np.nonzero(compared)
        distance = ((parts[row] - self.entries[entry])**2).sum(axis=1)
        starts = np.searchsorted(row, np.arange(len(parts)))
        best = np.minimum.reduceat(distance * len(self.entries) + entry, starts)
        return (best % len(self.entries)).astype(np.int64), best // len(self.entries)


def _parts_of(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``length`` components, and those as ``(vector, part, component)``."""
    fits = pc.equal(pc.list_value_length(column), length)
    values = column.filter(fits).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return fits.to_numpy(zero_copy_only=False), scaled(values).reshape(-1, PARTS, length // PARTS)


def _sums(entries: np.ndarray):
    """A function for ``mapInArrow``: for each entry, the number and the sum of its parts."""
    n_entries, width = entries.shape[1:]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(part) for part in entries]
        totals = np.zeros((PARTS, n_entries, width + 1), object)
        for batch in batches:
            _, vectors = _parts_of(batch.column("embedding"), PARTS * width)
            for part, book in enumerate(books if len(vectors) else []):
                own = vectors[:, part]
                chosen, _ = book.assign(own)
                order = np.argsort(chosen, kind="stable")
                found, starts = np.unique(chosen[order], return_index=True)
                counted = np.column_stack([own, np.ones(len(own), own.dtype)])
                totals[part, found] += np.add.reduceat(counted[order], starts)
        slots, limbs, sums = [], [], []
        for slot, total in enumerate(totals.ravel().tolist()):
            limb = 0
            while total:
                low = total if abs(total) < 1 << LIMB else total % (1 << LIMB)
                slots.append(slot)
                limbs.append(limb)
                sums.append(int(low))
                total, limb = (total - low) >> LIMB, limb + 1
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), pa.array(limbs, pa.int32()),
                                          pa.array(sums, pa.int64())], names=["slot", "limb", "total"])

    return add_up


def _encode(entries: np.ndarray, length: int):
    """A function for ``mapInArrow``: the code and the error of every vector."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(part) for part in entries]
        for batch in batches:
            codes, errors = np.full(batch.num_rows, None, object), np.full(batch.num_rows, None, object)
            fits, vectors = _parts_of(batch.column("embedding"), length)
            if len(vectors):
                chosen, distances = zip(*(book.assign(vectors[:, k]) for k, book in enumerate(books)), strict=True)
                codes[fits] = [bytes(row).hex() for row in np.column_stack(chosen).astype(np.uint8)]
                errors[fits] = [e if e <= LARGEST_LONG else None for e in sum(distances).tolist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("vec_id", "label")), pa.array(codes, pa.string()),
                 pa.array(errors, pa.int64())], names=["vec_id", "label", "code", "error"])

    return encode


def learn_codebooks(vectors: DataFrame) -> np.ndarray:
    """``(part, entry, component)`` integers, learned from all of ``vectors``.

    The driver receives the first entries and, in each round, the sums of every entry, which
    take the same room however many vectors there are.
    """
    first = vectors.orderBy("vec_id", "embedding").limit(ENTRIES).collect()
    length = len(first[0]["embedding"]) if first else 0
    if length % PARTS:
        raise ValueError(f"vectors of {length} components cannot be cut into {PARTS} equal parts")
    start = [row["embedding"] for row in first if len(row["embedding"]) == length]
    entries = scaled(np.array(start, np.float64).reshape(len(start), length))
    entries = entries.reshape(len(start), PARTS, length // PARTS).transpose(1, 0, 2)
    for _ in range(ROUNDS if length else 0):
        totals = np.zeros(entries.shape[:2] + (entries.shape[2] + 1,), object)
        sums = (vectors.select("embedding").mapInArrow(_sums(entries), "slot long, limb int, total long")
                .groupBy("slot", "limb").agg(F.sum("total").alias("total")))
        for row in sums.collect():
            totals.reshape(-1)[row["slot"]] += row["total"] << (LIMB * row["limb"])
        used = totals[:, :, -1] > 0
        moved = entries.astype(object)
        moved[used] = totals[used][:, :-1] // totals[used][:, -1:]
        small = max(abs(moved.max()), abs(moved.min())) < PLAIN_LIMIT
        entries = moved.astype(np.int64) if small else moved
    return entries


def codebooks_digest(entries: np.ndarray) -> str:
    """SHA-256 of all components in the order part, entry, component, joined by commas."""
    return hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, code, error, label_error, codebooks_sha256`` of each sound vector.

    ``code`` has two hex digits for each part: the index of its entry. ``error`` is the squared
    distance between the scaled vector and its entries, and ``label_error`` the sum over all
    vectors with an equal label, null labels together. Vectors that are null or hold null or
    non-finite components are left out. The length of the vector with the smallest ``vec_id``
    (null first) counts, which must be a multiple of the number of parts; vectors of another
    length keep a row without code and error. Repeated rows count each for itself. An error too
    large for a long is null, as is then the sum of its label. Other columns are ignored, and an
    empty table gives an empty result.
    """
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(sound).select("vec_id", "label", "embedding")
    entries = learn_codebooks(rows)
    length = entries.shape[0] * entries.shape[2]
    schema = rows.select("vec_id", "label").schema.add("code", "string").add("error", "long")
    coded = cut_lineage(rows.mapInArrow(_encode(entries, length), schema))
    complete = F.count("error") == F.count("code")
    sums = coded.groupBy(F.col("label").alias("_label")).agg(
        F.when(complete, F.try_sum("error")).alias("label_error"))
    return (coded.join(sums, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "label", "code", "error", "label_error",
                    F.lit(codebooks_digest(entries)).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all sound rows of ``embeddings``, with 16 parts and 64 entries for each."""
    return compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
