"""Document log-probabilities from a log-bilinear neural language model.

The most frequent words are classes of their own, and all others share classes by their
first letters. The model predicts the class of each word from the classes of the two words
before it: the vectors of the context words add up, and their product with a class vector,
plus a bias, is the class's score. Inside a shared class a word's probability comes from its
count. So each text gets a normalised probability over all words, unseen ones included.

Vectors are trained in numpy with noise-contrastive estimation. Training begins on a small
sample, which fixes the orientation of the vectors. Then every partition trains on all of its
texts, and the results are averaged by words seen. Word counts cover all training texts.

The most frequent counts travel with the tasks. All others stay in a distributed table that
the remaining words of the texts are joined with.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodica.llm.samples import fold
from periodica.llm.words import words_of
from periodica.session import cut_lineage

END = b""               # the token that ends each text
OWN_CLASSES = 384       # most frequent words with a class of their own
SHARED_CLASSES = 128
CLASSES = OWN_CLASSES + SHARED_CLASSES
WIDTH = 24              # length of the vectors
CARRIED_COUNTS = 65_536  # most frequent words whose counts travel with the tasks
CARRIED_BYTES = 64      # longer words are always joined
START_TEXTS, START_PASSES = 1000, 4
BATCH, NOISE, RATE = 1024, 64, 0.1
COUNTED_AT_ONCE = 200_000
MERGED_AT_ONCE = 32     # models averaged in one task


def tokens_of(text: str | None) -> list[bytes]:
    return [*words_of(text), END]


def shared_class(word: bytes) -> int:
    """The class that a word shares with others that begin alike."""
    first = word[:3]
    return OWN_CLASSES + (first[0] * 31 + first[-1] * 7 + len(first) + first[len(first) // 2]) % SHARED_CLASSES


@dataclass
class Vectors:
    before: np.ndarray      # of the previous word's class
    earlier: np.ndarray     # of the class before that
    output: np.ndarray
    bias: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.before, self.earlier, self.output, self.bias]

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self.parts()])

    @staticmethod
    def of(flat: np.ndarray) -> Vectors:
        size = CLASSES * WIDTH
        parts = np.split(np.asarray(flat, np.float32), [size, 2 * size, 3 * size])
        return Vectors(*(part.reshape(CLASSES, WIDTH) for part in parts[:3]), parts[3])


def contexts(classes: np.ndarray, lengths: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the previous word and of the one before, ``end`` standing ahead of each text."""
    starts = np.cumsum(lengths) - lengths
    before, earlier = np.roll(classes, 1), np.roll(classes, 2)
    before[starts] = earlier[starts] = end
    second = starts[lengths > 1] + 1
    earlier[second] = end
    return before, earlier


def summed(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of ``rows`` by class."""
    width = rows.shape[1]
    cells = at.astype(np.int64)[:, None] * width + np.arange(width)
    return np.bincount(cells.ravel(), rows.ravel(), CLASSES * width).reshape(CLASSES, width).astype(np.float32)


class Trainer:
    """Noise-contrastive estimation with one set of noise words for each batch."""

    def __init__(self, vectors: Vectors, noise: np.ndarray, seed: int):
        self.vectors = Vectors(*(part.copy() for part in vectors.parts()))
        self.noise, self.random = noise, np.random.default_rng(seed)
        self.log_noise = np.log(NOISE * noise).astype(np.float32)
        self.speed = [np.full_like(part, 1e-2) for part in self.vectors.parts()]

    def train(self, classes: np.ndarray, before: np.ndarray, earlier: np.ndarray) -> None:
        drawn = np.searchsorted(np.cumsum(self.noise), self.random.random((len(classes) // BATCH + 1, NOISE)))
        drawn = np.minimum(drawn, CLASSES - 1)
        for start, wrong in zip(range(0, len(classes), BATCH), drawn, strict=False):
            part = slice(start, start + BATCH)
            self._step(classes[part], before[part], earlier[part], wrong)

    def _step(self, right, before, earlier, wrong) -> None:
        v = self.vectors
        hidden = v.before[before] + v.earlier[earlier]
        target = v.output[right]
        score = (hidden * target).sum(axis=1) + v.bias[right] - self.log_noise[right]
        pull = 1 / (1 + np.exp(np.clip(score, -30, 30)))
        others = hidden @ v.output[wrong].T + v.bias[wrong] - self.log_noise[wrong]
        push = 1 / (1 + np.exp(-np.clip(others, -30, 30)))
        to_hidden = pull[:, None] * target - push @ v.output[wrong]
        to_output = summed(np.c_[pull[:, None] * hidden, pull], right)
        to_output -= summed(np.c_[push.T @ hidden, push.sum(axis=0)], wrong)
        slopes = [summed(to_hidden, before), summed(to_hidden, earlier), to_output[:, :-1], to_output[:, -1]]
        for part, speed, slope in zip(v.parts(), self.speed, slopes, strict=True):
            slope = slope / len(right)
            speed += slope * slope
            part += RATE * slope / np.sqrt(speed)


@dataclass
class LanguageModel:
    places: dict[bytes, int]        # of the most frequent words in the next two arrays
    counts: np.ndarray              # ends with 0, for all other words
    classes: np.ndarray
    members: np.ndarray             # for each class: log10 of its words + distinct words + 1; 0 if one word's own
    n_tokens: int
    n_distinct: int
    vectors: Vectors | None = None

    @staticmethod
    def of(carried: list[tuple[bytes, int]], n_tokens: int, n_distinct: int) -> LanguageModel:
        """An untrained model; the first ``OWN_CLASSES`` of ``carried`` get classes of their own."""
        classes = [k if k < OWN_CLASSES else shared_class(token) for k, (token, _) in enumerate(carried)]
        return LanguageModel({token: k for k, (token, _) in enumerate(carried)},
                             np.array([*(n for _, n in carried), 0]), np.array([*classes, 0], np.int16),
                             np.zeros(CLASSES), n_tokens, n_distinct)

    def places_of(self, tokens: list[bytes]) -> np.ndarray:
        """Each token's place in ``counts``; -1, the last one, for words that are not carried."""
        return np.fromiter(map(self.places.get, tokens, repeat(-1)), np.int32, len(tokens))

    def classes_of(self, tokens: list[bytes], places: np.ndarray) -> np.ndarray:
        classes = self.classes[places]
        others = np.flatnonzero(places < 0)
        classes[others] = [shared_class(tokens[k]) for k in others.tolist()]
        return classes


def count_words(docs: DataFrame) -> DataFrame:
    """``token, n``: every word of ``docs`` with its count, end tokens included."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flushed():
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                names=["token", "n"])
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(tokens_of(text.as_py()))
                if len(counts) >= COUNTED_AT_ONCE:
                    yield flushed()
                    counts = Counter()
        yield flushed()

    return docs.select("text").mapInArrow(counted, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> DataFrame:
    """The end token and the most frequent words, at most about ``CARRIED_COUNTS`` of them.

    Words are taken by levels of their count, so that their number is known before any is
    collected.
    """
    level = F.floor(F.log2("n") * 16)
    short = counts.where((F.length("token") <= CARRIED_BYTES) & (F.length("token") > 0)).withColumn("level", level)
    least, words = None, 0
    for row in short.groupBy("level").count().orderBy(F.desc("level")).collect():
        words += row["count"]
        if words > CARRIED_COUNTS:
            break
        least = row["level"]
    end = counts.where(F.length("token") == 0)
    return end if least is None else end.unionByName(short.where(F.col("level") >= least).drop("level"))


def _seen(batches: Iterator[pa.RecordBatch], model: LanguageModel):
    """Tokens, places, lengths, classes and contexts, in parts of a bounded number of texts."""
    end = model.places[END]
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            texts = [tokens_of(text.as_py()) for text in batch.column("text").slice(start, 512)]
            lengths = np.array([len(tokens) for tokens in texts])
            tokens = list(chain.from_iterable(texts))
            places = model.places_of(tokens)
            classes = model.classes_of(tokens, places)
            yield tokens, places, lengths, classes, *contexts(classes, lengths, end)


def starting_texts(docs: DataFrame) -> list[str]:
    """``START_TEXTS`` texts by the hash of their id, one for each id; only those reach the driver."""
    texts = docs.where("text IS NOT NULL").select(F.xxhash64("doc_id").alias("h"), "text")
    chosen = texts.select("h").distinct().orderBy("h").limit(START_TEXTS)
    rows = texts.join(F.broadcast(chosen), "h").groupBy("h").agg(F.min("text").alias("text")).collect()
    return [row["text"] for row in sorted(rows)]


def train_model(docs: DataFrame, counts: DataFrame) -> LanguageModel | None:
    """A model of all texts of ``docs``, whose words ``counts`` has; None if there are none."""
    totals = counts.agg(F.sum("n"), F.count("*")).first()
    if not totals[1]:
        return None
    carried = [(bytes(row["token"]), row["n"]) for row in frequent_words(counts).collect()]
    carried.sort(key=lambda pair: (pair[0] != END, -pair[1], pair[0]))
    own = {token: k for k, (token, _) in enumerate(carried[:OWN_CLASSES])}
    model = LanguageModel.of(carried, totals[0], totals[1])

    def shared(tokens: pd.Series) -> pd.Series:
        return pd.Series([own.get(t, -1) if t in own else shared_class(t) for t in map(bytes, tokens)], dtype="int32")

    by_class = (counts.withColumn("class", F.pandas_udf(shared, "int")("token")).groupBy("class")
                .agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect())
    noise = np.full(CLASSES, 0.5)
    for row in by_class:
        noise[row["class"]] += row["n"]
        if row["class"] >= OWN_CLASSES:
            model.members[row["class"]] = np.log10(row["n"] + row["distinct"] + 1)
    noise /= noise.sum()

    random = np.random.default_rng(7)
    first = Vectors(*(random.normal(0, 0.1, (CLASSES, WIDTH)).astype(np.float32) for _ in range(3)),
                    np.log(noise).astype(np.float32))
    sample = starting_texts(docs)
    trainer = Trainer(first, noise, 1)
    for _ in range(START_PASSES):
        for _, _, _, *seen in _seen([pa.RecordBatch.from_arrays([pa.array(sample, pa.string())], names=["text"])], model):
            trainer.train(*seen)
    started = trainer.vectors

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local, n = Trainer(started, noise, 2), 0
        for _, _, lengths, *seen in _seen(batches, model):
            local.train(*seen)
            n += int(lengths.sum())
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array([n], pa.int64()), pa.array([(local.vectors.flat() * np.float64(n)).tolist()], pa.list_(pa.float64()))],
                names=["n", "total"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0.0
        for batch in batches:
            n += sum(batch.column("n").to_pylist())
            for row in batch.column("total"):
                total = total + row.values.to_numpy()
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array([n], pa.int64()), pa.array([total.tolist()], pa.list_(pa.float64()))], names=["n", "total"])

    kind = "n long, total array<double>"
    models = cut_lineage(docs.select("text").mapInArrow(trained, kind))
    while (left := models.count()) > MERGED_AT_ONCE:
        models = cut_lineage(models.repartition(-(-left // MERGED_AT_ONCE)).mapInArrow(merged, kind))
    rows = models.collect()
    model.vectors = Vectors.of(sum(np.array(row["total"]) for row in rows) / sum(row["n"] for row in rows))
    return model


def class_log10(vectors: Vectors, classes: np.ndarray, before: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Normalised log10 probabilities; each distinct context is normalised once."""
    pairs, context = np.unique(before.astype(np.int64) * CLASSES + earlier, return_inverse=True)
    hidden = vectors.before[pairs // CLASSES] + vectors.earlier[pairs % CLASSES]
    norm = np.empty(len(pairs), np.float32)
    for start in range(0, len(pairs), BATCH):
        scores = hidden[start:start + BATCH] @ vectors.output.T + vectors.bias
        top = scores.max(axis=1)
        norm[start:start + BATCH] = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
    own = (hidden[context] * vectors.output[classes]).sum(axis=1) + vectors.bias[classes]
    return (own - norm[context]).astype(float) / np.log(10)


def score_texts(docs: DataFrame, model: LanguageModel | None, counts: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``docs``.

    Null text is empty: its end token is all it has. ``base_score`` is the log10 probability
    by word counts alone. Without training texts both scores are 0. Repeated rows are
    scored each for itself, and other columns are ignored.
    """
    if model is None:
        size = F.size(F.expr(r"regexp_extract_all(coalesce(text, ''), '[^\\x20\\x09-\\x0D]+', 0)")) + 1
        return docs.select(F.col("doc_id").cast("long"), size.cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_known"),
                           F.lit(0).cast("long").alias("train_tokens"), F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_all, log_counts = np.log10(model.n_tokens + model.n_distinct + 1), np.log10(model.counts + 1)
        for batch in batches:
            sizes, known, base, score, rest = [], [], [], [], []
            for tokens, places, lengths, classes, before, earlier in _seen([batch], model):
                log_count = log_counts[places]
                starts = np.cumsum(lengths) - lengths
                by_class = class_log10(model.vectors, classes, before, earlier) - model.members[classes]
                by_class += np.where(classes >= OWN_CLASSES, log_count, 0)
                sizes += lengths.tolist()
                known += np.add.reduceat(places >= 0, starts, dtype=np.int64).tolist()
                base += (np.add.reduceat(log_count, starts) - lengths * log_all).tolist()
                score += np.add.reduceat(by_class, starts).tolist()
                missing = np.flatnonzero(places < 0)
                words = [tokens[k] for k in missing.tolist()]
                ends = np.searchsorted(missing, starts + lengths).tolist()
                rest += [words[start:end] for start, end in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (sizes, known, base, score)), pa.array(rest, pa.list_(pa.binary()))],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score", "rest"])

    first = cut_lineage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scored, "doc_id long, n_tokens long, n_known long, base_score double, score double, rest array<binary>")
        .withColumn("row", F.monotonically_increasing_id()))
    joined = (first.select("row", F.explode("rest").alias("token")).join(counts, "token").groupBy("row")
              .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return first.drop("rest").join(joined, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of the ``documents`` texts, learned from six of their seven folds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    learned = docs.where(fold("doc_id", 7) != 2)
    counts = cut_lineage(count_words(learned))
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False)).alias("held_out")
    scored = score_texts(docs, train_model(learned, counts), counts)
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")
