"""Reporters whose adoption of a channel took the most similar course.

A reporter's course is the logarithm of its growth since its first month. Two courses are
compared by time warping: months are matched in order, so that a slow and a fast adopter can
still be alike. Every reporter is compared with all others, in cells of two blocks of
reporters, each pair once:

1. Within its own block a reporter finds near peers. Its n-th distance there is a limit that
   none of its n most similar peers exceeds.
2. A lower bound, the distance of each month to the other course's nearest one, is found for
   all pairs of a cell by two matrix products. It rules most of them out.
3. The others are warped, many at once: first in single precision, whose rounding is allowed
   for, and in double precision where that lies within a limit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodica.operators.regional import NATIONAL_TOTAL
from periodica.session import cut_lineage

LEAST_MONTHS = 24
PEERS = 5
BLOCK = 1024            # reporters in a block
BINS = 1024             # of values, for the lower bound
NEARBY = 32             # peers with the lowest bounds that a reporter's limit is taken from
WARPED_AT_ONCE = 256


class Courses:
    """Courses of different lengths as the rows of one table."""

    def __init__(self, courses: list[np.ndarray]):
        self.lengths = np.array([len(course) for course in courses])
        self.exact = np.zeros((len(courses), self.lengths.max()))
        for row, course in zip(self.exact, courses):
            row[:len(course)] = course
        self.rough = self.exact.astype(np.float32)

    def costs(self, a: np.ndarray, b: np.ndarray, rough: bool = False) -> np.ndarray:
        """The least summed difference of any matching of row ``a[k]`` with row ``b[k]``, for every k."""
        table, found = self.rough if rough else self.exact, np.empty(len(a))
        # Pairs of similar lengths go together, as each table of matchings is as large as its longest pair.
        order = np.lexsort((self.lengths[b], self.lengths[a]))
        for some in (order[start:start + WARPED_AT_ONCE] for start in range(0, len(order), WARPED_AT_ONCE)):
            n, m = self.lengths[a[some]], self.lengths[b[some]]
            found[some] = _warp(np.ascontiguousarray(table[a[some], :n.max()].T),
                                np.ascontiguousarray(table[b[some], :m.max()].T[::-1]), n, m)
        return found

    def near(self, a: np.ndarray, b: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the pairs cost no more than their limit, and their costs."""
        rough, months = self.costs(a, b, rough=True), self.lengths[a] + self.lengths[b]
        rounding = months * 2.0**-22 * (rough + 2 * np.abs(self.exact).max())
        kept = np.flatnonzero(rough - rounding <= limits)
        costs = self.costs(a[kept], b[kept])
        within = costs <= limits[kept]
        return kept[within], costs[within]


def _warp(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Matching costs of the columns of ``a`` with those of ``b``, whose rows are in reverse order.

    Column k has ``n[k]`` and ``m[k]`` months. The tables of partial matchings are filled by
    diagonals, as each entry depends on the two diagonals before its own alone.
    """
    before, last, reached = (np.full((len(a) + 1, a.shape[1]), np.inf, a.dtype) for _ in range(3))
    differences, costs, ends = np.empty_like(a), np.empty(a.shape[1], a.dtype), n + m - 2
    for diagonal in range(ends.max() + 1):
        low, high = max(0, diagonal - len(b) + 1), min(len(a), diagonal + 1)
        shift = len(b) - 1 - diagonal
        difference, entry = differences[low:high], reached[low + 1:high + 1]
        np.abs(np.subtract(a[low:high], b[low + shift:high + shift], out=difference), out=difference)
        if diagonal:
            np.minimum(last[low:high], last[low + 1:high + 1], out=entry)
            np.minimum(entry, before[low:high], out=entry)
            entry += difference
        else:
            entry[:] = difference
        reached[low] = np.inf
        reached[high + 1:high + 2] = np.inf
        if diagonal >= ends.min():
            ended = np.flatnonzero(ends == diagonal)
            costs[ended] = reached[n[ended], ended]
        before, last, reached = last, reached, before
    return costs


def warping_costs(course: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """The least summed difference of any matching of ``course`` with each of ``others``."""
    return Courses([course, *others]).costs(np.zeros(len(others), int), np.arange(1, len(others) + 1))


def all_least_costs(courses: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """A lower bound of the matching cost of each of ``courses`` with each of ``others``.

    Every month is matched with some month of the other course, so it costs at least the
    distance to the nearest one. Months are counted by bins of values, and a bin's distance
    is that of its nearest point.
    """
    edges = np.append(np.unique(np.quantile(np.concatenate([*courses, *others]), np.linspace(0, 1, BINS))), np.inf)

    def binned(some: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        counts, gaps = np.empty((2, len(some), len(edges) - 1), np.float32)
        for count, gap, course in zip(counts, gaps, some):
            ordered = np.sort(course)
            count[:] = np.bincount(np.searchsorted(edges, ordered, "right") - 1, minlength=len(count))
            place = np.searchsorted(ordered, edges).clip(1, len(ordered) - 1)
            nearest = np.minimum(np.abs(edges - ordered[place - 1]), np.abs(edges - ordered[place]))
            gap[:] = np.where(count > 0, 0, np.minimum(nearest[:-1], nearest[1:]))
        return counts, gaps

    (counts, gaps), (other_counts, other_gaps) = binned(courses), binned(others)
    # Single precision may round the sums up by less than this share.
    return np.maximum(counts @ other_gaps.T, gaps @ other_counts.T) * (1 - 2e-4)


def least_costs(course: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """A lower bound of :func:`warping_costs`: every month is matched with some month."""
    return all_least_costs([course], others)[0]


def peer_limits(block: pd.DataFrame, n: int) -> pd.DataFrame:
    """``block`` with the ``n``-th smallest distance that was found for each reporter within it."""
    limits, courses = np.full(len(block), np.inf), list(block["course"])
    if len(courses) > n:
        table = Courses(courses)
        months = table.lengths[:, None] + table.lengths
        bounds = all_least_costs(courses, courses) / months
        np.fill_diagonal(bounds, np.inf)
        some = min(max(NEARBY, n), len(courses) - 1)
        peers = np.argpartition(bounds, some - 1, axis=1)[:, :some]
        own = np.repeat(np.arange(len(courses)), some)
        distances = table.costs(own, peers.ravel()) / months[own, peers.ravel()]
        limits = np.sort(distances.reshape(peers.shape), axis=1)[:, n - 1]
    return block.assign(limit=limits)


def compare(cell: pd.DataFrame, n: int) -> pd.DataFrame:
    """The ``n`` closest peers within their limits, for each reporter of the two blocks of a cell."""
    cell = cell.sort_values("block", kind="stable")
    names, courses, limits = cell["entity_code"].to_numpy(), list(cell["course"]), cell["limit"].to_numpy()
    split = int((cell["block"] == cell["block"].iloc[0]).sum())
    one_block = cell["cell"].iloc[0]["a"] == cell["cell"].iloc[0]["b"]
    if split == len(cell) and not one_block:
        return pd.DataFrame({"entity_code": [], "peer_code": [], "distance": []})
    start = 0 if one_block else split
    table = Courses(courses)
    months = table.lengths[:split, None] + table.lengths[start:]
    allowed = np.maximum(limits[:split, None], limits[start:]) * (1 + 1e-12) * months
    possible = all_least_costs(courses[:split], courses[start:]) <= allowed
    a, b = np.nonzero(np.triu(possible, 1) if one_block else possible)
    kept, costs = table.near(a, b + start, allowed[a, b])
    distances = costs / months[a[kept], b[kept]]
    a, b = a[kept], b[kept] + start
    found = pd.DataFrame({"entity_code": names[np.append(a, b)], "peer_code": names[np.append(b, a)],
                          "distance": np.append(distances, distances)})
    found = found[found["distance"] <= limits[np.append(a, b)]]
    return found.sort_values(["distance", "peer_code"]).groupby("entity_code").head(n)


def similar_adopters(long: DataFrame, metric: str = "mobile_volume", n: int = PEERS,
                     exclude: tuple[str, ...] = (NATIONAL_TOTAL,)) -> DataFrame:
    """``entity_code, rank, peer_code, distance``: the ``n`` most similar peers of each entity.

    ``distance`` is the least summed difference of matched months over the number of months of
    both. Entities with fewer than 24 positive values take no part; missing months are skipped.
    """
    month = F.struct("period", "value")
    values = F.transform(F.array_sort(F.collect_list(month)), lambda m: m["value"])
    courses = cut_lineage(
        long.where((F.col("metric") == metric) & (F.col("value") > 0) & ~F.col("entity_code").isin(*exclude))
        .groupBy("entity_code").agg(values.alias("v")).where(F.size("v") >= LEAST_MONTHS)
        .select("entity_code", F.transform("v", lambda x: F.ln(x / F.col("v")[0])).alias("course")))
    blocks = -(-courses.count() // BLOCK) or 1
    own = F.pmod(F.xxhash64("entity_code"), F.lit(blocks)).cast("int")
    # A number of partitions is given, as the work grows with pairs and not with the size of the rows.
    limited = cut_lineage(courses.withColumn("block", own).repartition(blocks, "block").groupBy("block").applyInPandas(
        lambda block: peer_limits(block, n), "entity_code string, course array<double>, block int, limit double"))
    cells = limited.withColumn("cell", F.explode(F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda k: F.struct(
        F.least("block", k).alias("a"), F.greatest("block", k).alias("b")))))
    best = cells.repartition(blocks * (blocks + 1) // 2, "cell").groupBy("cell").applyInPandas(
        lambda cell: compare(cell, n), "entity_code string, peer_code string, distance double")
    rank = F.row_number().over(Window.partitionBy("entity_code").orderBy("distance", "peer_code"))
    return best.withColumn("rank", rank).where(F.col("rank") <= n).select("entity_code", "rank", "peer_code", "distance")
