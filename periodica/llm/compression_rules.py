"""Quality rules on how far a text compresses.

Repetitive text compresses far better than prose and noise far worse. Each text is
compressed as a whole and in fixed chunks with zstandard, and the ratios of compressed to
plain bytes are held against limits for the length of what was compressed. A text fails
when its whole, or half of its chunks or more, lie outside the limits.

The limits come from the corpus: the median ratio of each band of lengths, and how far
ratios commonly lie from it. Scripts of one, two and three bytes a character have limits of
their own, as they compress differently. Word, symbol and repetition counts of the same pass
give plain base rules besides; only texts that pass them count for the limits.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodica.llm.words import words_of
from periodica.session import cut_lineage

LEVEL = 3
CHUNK_BYTES = 8192
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
LEAST_BYTES = 100       # the frame alone takes over ten bytes, so shorter pieces tell nothing
BANDS_PER_DOUBLING = 4  # bands of lengths between a length and its double
ENOUGH_RATIOS = 50      # ratios that limits are derived from, at least
WIDEST = 4              # bands on each side that may be added to have enough
SPREADS = 3.5           # allowed distance from the median, in standard deviations
LEAST_SPREAD = 0.002
STEPS = 1000            # ratios are counted in steps of one thousandth
# From this many bytes on: least and greatest ratio where the corpus has too few texts of
# such a length to derive limits from.
RATIO_LIMITS = (
    (0, 0.00, 9.00),
    (100, 0.42, 1.20),
    (200, 0.42, 1.00),
    (400, 0.42, 0.90),
    (800, 0.40, 0.80),
    (1600, 0.37, 0.72),
    (3200, 0.34, 0.68),
    (6400, 0.30, 0.65),
)
_FROM = [row[0] for row in RATIO_LIMITS]
_SYMBOLS = regex.compile(r"[#*$%&|<>]")

COUNTS = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean")
SCHEMA = f"{COUNTS}, ratio double, bad_chunks double, kept boolean"
MEASURED = f"{COUNTS}, n_bytes long, width int, whole long, chunks array<int>"

# Least and greatest ratio by bytes a character and band of lengths.
Limits = Mapping[tuple[int, int], tuple[float, float]]


def band_of(n_bytes: int) -> int:
    return int(BANDS_PER_DOUBLING * np.log2(n_bytes))


def derived_limits(counts: Mapping[tuple[int, int], Mapping[int, int]]) -> Limits:
    """Limits around the median, from ``{(width, band): {ratio in steps: texts}}``.

    The spread is the median distance from the median, scaled to a standard deviation, so
    up to half of the texts may be odd without moving the limits much. A band with few
    texts takes its neighbours in; one that still has too few gets no limits.
    """
    limits = {}
    for width, band in {(w, b + k) for w, b in counts for k in range(-WIDEST, WIDEST + 1)}:
        for reach in range(WIDEST + 1):
            near: defaultdict[int, int] = defaultdict(int)
            for k in range(band - reach, band + reach + 1):
                for step, n in counts.get((width, k), {}).items():
                    near[step] += n
            if sum(near.values()) >= ENOUGH_RATIOS:
                steps, texts = np.array(sorted(near.items())).T
                middle = _median(steps, texts)
                spread = max(1.4826 * _median(np.abs(steps - middle), texts) / STEPS, LEAST_SPREAD)
                limits[width, band] = (middle / STEPS - SPREADS * spread, middle / STEPS + SPREADS * spread)
                break
    return limits


def _median(values: np.ndarray, times: np.ndarray) -> float:
    order = np.argsort(values, kind="stable")
    upto = np.cumsum(times[order])
    return float(values[order][np.searchsorted(upto, upto[-1] / 2)])


def outside_limits(n_bytes: int, compressed: int, width: int, limits: Limits) -> bool:
    """Whether a piece of ``n_bytes`` bytes compresses too well or too badly."""
    if n_bytes < LEAST_BYTES:
        return False
    least, greatest = limits.get((width, band_of(n_bytes))) or RATIO_LIMITS[bisect_right(_FROM, n_bytes) - 1][1:]
    return not least <= compressed / n_bytes <= greatest


def chunk_sizes(n_bytes: int) -> list[int]:
    return [min(CHUNK_BYTES, n_bytes - k) for k in range(0, n_bytes, CHUNK_BYTES)]


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more, first ones included."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, window, uses = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True,
                                return_counts=True)
    again = uses[window] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k:k + len(again)] |= again
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if words_of(line)]
    return len(lines) - len(set(lines))


def measure(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """The columns of ``MEASURED`` after ``doc_id``, for one text."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = words_of(text, lower=False)
    blanks = len(data) - sum(map(len, words))
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
    whole = len(compressor.compress(data))
    chunks = [whole]
    if len(data) > CHUNK_BYTES:
        chunks = [len(compressor.compress(data[k:k + CHUNK_BYTES])) for k in range(0, len(data), CHUNK_BYTES)]
    return (len(words), len(text) - blanks, len(_SYMBOLS.findall(text)), repeated_lines(text),
            repeats, failed, len(data), round(len(data) / max(len(text), 1)), whole, chunks)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    kinds = [pa.int64()] * 5 + [pa.bool_(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
    names = [part.split()[0] for part in MEASURED.split(", ")]
    for batch in batches:
        if batch.num_rows:
            rows = [measure(text.as_py(), compressor) for text in batch.column("text")]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=names)


def _ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ratios of each text and of its first and last chunk, so that long texts do not outvote others."""
    for batch in batches:
        counts: defaultdict[tuple[int, int, int], int] = defaultdict(int)
        for n_bytes, width, whole, chunks in zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True):
            pieces = [(n_bytes, whole)]
            if len(chunks) > 1:
                sizes = chunk_sizes(n_bytes)
                pieces += [(sizes[0], chunks[0]), (sizes[-1], chunks[-1])]
            for size, compressed in pieces:
                if size >= LEAST_BYTES:
                    counts[width, band_of(size), round(STEPS * compressed / size)] += 1
        columns = list(zip(*((*key, n) for key, n in counts.items()), strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns],
                                         names=["width", "band", "step", "n"])


def _judged(limits: Limits):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for failed, n_bytes, width, whole, chunks in zip(
                    *(batch.column(name).to_pylist() for name in ("base_failed", "n_bytes", "width", "whole", "chunks")),
                    strict=True):
                pieces = zip(chunk_sizes(n_bytes) or [0], chunks, strict=True)
                bad = sum(outside_limits(size, part, width, limits) for size, part in pieces) / len(chunks)
                kept = not failed and not outside_limits(n_bytes, whole, width, limits) and bad < 0.5
                rows.append((whole / max(n_bytes, 1), bad, kept))
            columns = list(zip(*rows, strict=True)) or [()] * 3
            kinds = (pa.float64(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:7], *(pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True))],
                names=[part.split()[0] for part in SCHEMA.split(", ")])
    return judge


def compression_rules(docs: DataFrame) -> DataFrame:
    """Counts, ratios and the verdict ``kept`` for each row of ``docs``.

    Null text counts as empty; an empty text has no words and so fails the base rules.
    Repeated rows are judged each for itself. Columns besides ``doc_id`` and ``text`` are
    ignored.
    """
    measured = cut_lineage(docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(_measured, MEASURED))
    ratios = (measured.where("NOT base_failed").select("n_bytes", "width", "whole", "chunks")
              .mapInArrow(_ratios, "width long, band long, step long, n long")
              .groupBy("width", "band", "step").agg(F.sum("n").alias("n")))
    counts: defaultdict[tuple[int, int], dict[int, int]] = defaultdict(dict)
    for row in ratios.collect():  # at most some hundred steps in each of some dozen bands
        counts[row["width"], row["band"]][row["step"]] = row["n"]
    return measured.mapInArrow(_judged(derived_limits(counts)), SCHEMA)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compression rules over the ``documents`` table."""
    return compression_rules(spark.read.parquet(f"{folder}/documents.parquet"))
