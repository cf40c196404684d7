"""Comparing all pairs within groups of any size, a bounded number of rows at a time.

A large group is cut into blocks, and each pair of blocks is a cell of its own, so no task
holds more than two blocks and no pair is left out. A cell gives back a spanning forest of
its links, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodica.llm.words import SHINGLE_WORDS, shingle_hashes, words_of

BLOCK = 512             # rows in a block of a large group
_BITS = 1 << 16         # shingles compared at a time, as packed bits


def spanning_links(near: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect what the symmetric matrix ``near`` connects, without cycles."""
    links, open_ = [], np.ones(len(near), bool)
    for root in range(len(near)):
        if not open_[root]:
            continue
        open_[root] = False
        edge = np.array([root])
        while len(edge):
            found = np.flatnonzero(near[edge].any(axis=0) & open_)
            open_[found] = False
            links += [(root, int(k)) for k in found]
            edge = found
    return links


def linked_texts(texts: list[str], link_percent: int, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Which texts share ``link_percent`` of their shingles, counted exactly."""
    sets = [shingle_hashes(words_of(text), shingle_words) for text in texts]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingles, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _BITS):
        lo, hi = np.searchsorted(column, (start, start + _BITS))
        width = int(column[hi - 1]) - start + 1
        grid = np.zeros((len(sets), -(-width // 64) * 64), bool)
        grid[owner[lo:hi], column[lo:hi] - start] = True
        packed = np.packbits(grid, axis=1).view(np.uint64)
        for k in range(len(sets) - 1):
            common[k, k + 1:] += np.bitwise_count(packed[k] & packed[k + 1:]).sum(axis=1, dtype=np.int64)
    union = sizes[:, None] + sizes - common
    near = np.triu((100 * common >= link_percent * union) & (common > 0), 1)
    return near | near.T


def links_within(groups: Callable[[np.ndarray, pa.Table], np.ndarray]):
    """A function for ``mapInArrow`` over rows sorted by ``cell``: links of every cell."""

    def of_cells(table: pa.Table) -> pa.RecordBatch:
        cells, ids = table.column("cell").to_numpy(), table.column("doc_id").to_numpy()
        starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
        a, b = [], []
        for lo, hi in zip(starts, np.r_[starts[1:], len(cells)], strict=True):
            if hi - lo > 1:
                for i, j in spanning_links(groups(ids[lo:hi], table.slice(lo, hi - lo))):
                    a.append(ids[lo + i])
                    b.append(ids[lo + j])
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                          names=["a", "b"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = batch.column("cell").to_numpy()
            last = int(np.searchsorted(cells, cells[-1]))
            if last or held and held[-1].column("cell")[0].as_py() != cells[0]:
                yield of_cells(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield of_cells(pa.Table.from_batches(held))

    return links


def in_cells(rows: DataFrame, group: str, size: str) -> DataFrame:
    """Deal each row to the cells of its group: one, or one for each other block of it."""
    blocks = F.ceil(F.col(size) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id", group), blocks).cast("int")
    with_other = F.transform(
        F.filter(F.sequence(F.lit(0), blocks - 1), lambda k: k != F.col("_own")),
        lambda k: F.xxhash64(F.col(group), F.least(k, "_own"), F.greatest(k, "_own")))
    dealt = rows.withColumn("_own", own).withColumn(
        "cell", F.explode(F.when(blocks == 1, F.array(F.xxhash64(F.col(group)))).otherwise(with_other)))
    return dealt.drop("_own", group, size).repartition("cell").sortWithinPartitions("cell")
