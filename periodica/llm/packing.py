"""Best-fit packing of tokenized documents into sequences of a fixed length.

Documents are tokenized once; only those longer than a sequence are cut, so that all pieces
but the first fill one. How many pieces
there are of each length is all that the packing plan needs. The plan is a configuration
linear program: a configuration is a multiset of lengths that fits one sequence, and the
program covers all pieces with the fewest sequences. Multiplicative weights solve it: every
length has a price, a knapsack dynamic program finds the configuration worth most, and the
prices of the lengths that it covers fall. The found configurations are then rounded to
whole sequences, and what rounding leaves over goes best-fit into the free room.

The plan has a bounded size whatever the corpus. Pieces find their places by their rank
among pieces of equal length, counted in parallel over many shares of each length.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from periodica.session import cut_lineage

SEQUENCE_TOKENS = 2048
END_ID = 0              # follows each document
ROUNDS = 200            # rounds of multiplicative weights
STEP = 0.5              # how fast prices fall
SHARES = 64             # shares of each length that are ranked side by side
RANKS = "byte_bpe_50k.tiktoken"
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def encoder(ranks_path: str):
    """The byte-level BPE tokenizer of a rank file.

    The ``.json`` file of the same name beside it lists the added tokens, such as
    ``<|endoftext|>``; each has one id wherever a text spells it out.
    """
    import base64

    import tiktoken
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


def token_ids(tokenizer, text: str, ranks_path: str) -> list[int]:
    """The ids of a text; very long blanks, which overflow the fast tokenizer, go to the slow one."""
    try:
        return tokenizer.encode(text, allowed_special="all")
    except ValueError:
        from tokenizers import Tokenizer
        slow = Tokenizer.from_file(f"{os.path.splitext(ranks_path)[0]}.json")
        return slow.encode(text, add_special_tokens=False).ids


def _pieces(ranks_path: str, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(ranks_path)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.array([*token_ids(tokenizer, text.as_py() or "", ranks_path), END_ID], "<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity)
                    part = ids[start:end]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part.tobytes())))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return cut


def fullest(prices: np.ndarray, capacity: int, lengths: np.ndarray) -> Counter:
    """The configuration of greatest total price, by an unbounded knapsack over ``lengths``."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    shortest = int(lengths[0])
    for room in range(shortest, capacity + 1):
        fits = lengths[:np.searchsorted(lengths, room, "right")]
        worth = best[room - fits] + prices[:len(fits)]
        k = int(worth.argmax())
        if worth[k] > best[room - 1]:
            best[room], last[room] = worth[k], k
        else:
            best[room] = best[room - 1]
    found, room = Counter(), capacity
    while room >= shortest:
        if last[room] < 0:
            room -= 1
        else:
            found[int(lengths[last[room]])] += 1
            room -= int(lengths[last[room]])
    return found


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS,
                   rounds: int = ROUNDS) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths of a sequence, number of such sequences)`` that hold each piece exactly once."""
    left = Counter({length: n for length, n in histogram.items() if n})
    plan: Counter[tuple[int, ...]] = Counter()
    if full := left.pop(capacity, 0):
        plan[(capacity,)] = full
    if left:
        lengths = np.array(sorted(left))
        counts = np.array([left[n] for n in lengths.tolist()], float)
        prices, used = lengths / capacity, Counter()
        for _ in range(rounds):
            found = fullest(prices, capacity, lengths)
            taken = np.array([found[n] for n in lengths.tolist()], float)
            often = (counts[taken > 0] / taken[taken > 0]).min()
            used[tuple(sorted(found.elements(), reverse=True))] += often
            prices = prices * np.exp(-STEP * often * taken / counts)
            prices /= prices.max()
        covered = Counter()
        for sequence, often in used.items():
            for length in sequence:
                covered[length] += often
        scale = 1 / max(1.0, max(covered[n] / left[n] for n in covered))
        for sequence, often in sorted(used.items(), key=lambda x: (-sum(x[0]), x[0])):
            need = Counter(sequence)
            fits = min(left[n] // k for n, k in need.items())
            if whole := min(fits, int(often * scale)):
                plan[sequence] += whole
                left.subtract({n: k * whole for n, k in need.items()})
        best_fit(+left, capacity, plan)
    return sorted(plan.items())


def best_fit(left: Counter, capacity: int, plan: Counter) -> None:
    """Put the pieces of ``left``, longest first, into the tightest sequences that take them.

    Equal sequences are handled together: ``n`` equal pieces go into as many equal gaps at
    once as there are, so the work follows the number of lengths, not of pieces.
    """
    gaps: list[int] = []
    open_: defaultdict[int, Counter] = defaultdict(Counter)
    for sequence in list(plan):
        if room := capacity - sum(sequence):
            if room not in open_:
                insort(gaps, room)
            open_[room][sequence] = plan.pop(sequence)
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = min(capacity // length, n)
                sequences, room = n // each, capacity - each * length
                n -= sequences * each
                target = (length,) * each
            else:
                gap = gaps[at]
                sequence, there = open_[gap].popitem()
                each = min(gap // length, n)
                sequences = min(there, n // each)
                if there > sequences:
                    open_[gap][sequence] = there - sequences
                if not open_[gap]:
                    del open_[gap], gaps[at]
                n -= sequences * each
                target, room = (*sequence, *(length,) * each), gap - each * length
            if room:
                if room not in open_:
                    insort(gaps, room)
                open_[room][target] += sequences
            else:
                plan[target] += sequences
    for sequences in open_.values():
        plan.update(sequences)


def _placed(plan: list[tuple[tuple[int, ...], int]]):
    """Give each piece the place that belongs to its rank among pieces of its length."""
    runs: defaultdict[int, list[tuple[int, int, int, tuple[int, ...]]]] = defaultdict(list)
    ranks: Counter[int] = Counter()
    first = 0
    for sequence, times in plan:
        places, offset = defaultdict(list), 0
        for length in sequence:
            places[length].append(offset)
            offset += length
        for length, offsets in places.items():
            runs[length].append((ranks[length], first, len(offsets), tuple(offsets)))
            ranks[length] += times * len(offsets)
        first += times
    starts = {length: np.array([run[0] for run in own]) for length, own in runs.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences, offsets = [], []
            for length, rank in zip(batch.column("length").to_pylist(), batch.column("rank").to_pylist(),
                                    strict=True):
                run = runs[length][int(np.searchsorted(starts[length], rank, "right")) - 1]
                times, slot = divmod(rank - run[0], run[2])
                sequences.append(run[1] + times)
                offsets.append(run[3][slot])
            kept = [batch.column(name) for name in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return place


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The place of each piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Null and empty texts are one end token. Repeated rows are packed each for itself, also
    when their ``doc_id`` is null. ``ids_crc32`` is the checksum of the piece's token ids as
    little-endian 32-bit numbers. Other columns are ignored. ``ranks_path`` and the ``.json``
    file beside it must be readable on every executor.
    """
    pieces = cut_lineage(docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(
        _pieces(ranks_path, capacity),
        "doc_id long, piece int, start long, length long, ids_crc32 long"))
    share = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SHARES))
    shared = pieces.withColumn("share", share)
    sizes = shared.groupBy("length", "share").agg(F.count("*").alias("n")).collect()
    histogram, before = Counter(), []
    for row in sorted(sizes):  # at most capacity x SHARES rows
        before.append((row["length"], row["share"], histogram[row["length"]]))
        histogram[row["length"]] += row["n"]
    if not before:
        return pieces.selectExpr("*", "0L AS sequence_id", "0L AS offset")
    firsts = docs.sparkSession.createDataFrame(before, "length long, share long, before long")
    order = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (shared.withColumn("within", F.row_number().over(order) - 1)
              .join(firsts, ["length", "share"])
              .withColumn("rank", F.col("before") + F.col("within")))
    return ranked.drop("share", "within", "before").mapInArrow(
        _placed(plan_sequences(histogram, capacity)),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table packed with the tokenizer files in ``TOKENIZER_DIR``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
