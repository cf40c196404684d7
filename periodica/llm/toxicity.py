"""Toxic spans and document scores from a linear-chain conditional random field.

Every word is toxic or not. The field weighs the word itself, its first letters and the tag
of the word before. It learns from labelled words: documents carry labels for the whole
only, so a word of a toxic document counts as toxic when documents with it, or with words
that begin like it, are toxic far more often than others. The forward-backward algorithm
gives each word's marginal probability. Words above one half make the offending spans, and a
logistic curve over the marginals of a document gives its score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodica.llm.samples import distinct_texts, fold, labelled_sample
from periodica.llm.words import words_of

TRAIN_TEXTS = 1000          # at most so many training texts of either label
TELLING_RATIO = 5.0         # least ratio of a telling feature's share of toxic to other texts
TELLING_EVIDENCE = 14.0     # nats by which its texts are more often toxic than all are
CHAIN_WORDS = 256           # words of a long text that are worked on one after the other
PREFIX_LETTERS = (4, 5, 6)
STEPS, RATE, PENALTY = 60, 0.3, 1e-3
CACHED_WORDS = 200_000
TEXTS_AT_ONCE = 512
_EDGES = bytes(set(range(33, 128)) - set(b"abcdefghijklmnopqrstuvwxyz"))
_WORD = regex.compile(r"[^\x20\x09-\x0D]+")


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[bytes, float]     # of features, for "toxic" against "not"
    bias: float
    links: tuple[float, float, float, float]    # potentials of tag pairs 00, 01, 10, 11
    curve: tuple[float, ...]        # logistic weights of the document statistics


def features(word: bytes) -> list[bytes]:
    """The bare word, and its first letters marked with a star."""
    word = word.strip(_EDGES)
    if not word:
        return []
    letters = word.decode("utf-8", "ignore")
    return [word, *(letters[:n].encode() + b"*" for n in PREFIX_LETTERS if len(letters) >= n)]


def chains(lengths: np.ndarray) -> np.ndarray:
    """Lengths of the chains of at most ``CHAIN_WORDS`` words that make up texts of these lengths."""
    whole = lengths // CHAIN_WORDS
    counts = np.stack([whole, np.ones_like(whole)], axis=1).ravel()
    sizes = np.repeat(np.stack([np.full_like(whole, CHAIN_WORDS), lengths % CHAIN_WORDS], axis=1).ravel(), counts)
    return sizes[sizes > 0]


def steps(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For the first, second, ... word of all chains at once: which chains have it, and where."""
    order = np.argsort(-sizes, kind="stable")
    longer = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), "right")
    for t, n in enumerate(longer):
        yield order[:n], starts[order[:n]] + t


def forward_odds(odds: np.ndarray, lengths: np.ndarray, links) -> np.ndarray:
    """Odds of "toxic" for each word of many texts, given the words up to it.

    With two tags the odds are a recursion on one number. A long text is worked on in chains
    side by side: what a chain makes of the odds that enter it is a quotient of two linear
    terms, so the entering odds of all its chains follow first, and then those of its words.
    """
    t00, t01, t10, t11 = links
    sizes = chains(lengths)
    starts = np.cumsum(sizes) - sizes
    found = odds.copy()

    def follow(chosen, entering=None):
        """The words of the chosen chains; without ``entering``, the first ones keep their own odds."""
        for t, (which, at) in enumerate(steps(starts[chosen], sizes[chosen])):
            if t or entering is not None:
                before = found[at - 1] if t else entering[which]
                found[at] = odds[at] * (t01 + t11 * before) / (t00 + t10 * before)

    opens = np.isin(starts, (np.cumsum(lengths) - lengths)[lengths > 0])
    follow(np.flatnonzero(opens))
    later = np.flatnonzero(~opens)
    if not len(later):
        return found
    turns = np.tile(np.eye(2), (len(later), 1, 1))
    for which, at in steps(starts[later], sizes[later]):
        (a, b), (c, d) = turns[which].transpose(1, 2, 0)
        own = odds[at]
        turned = np.array([[own * (t11 * a + t01 * c), own * (t11 * b + t01 * d)], [t10 * a + t00 * c, t10 * b + t00 * d]])
        turns[which] = (turned / turned.sum(axis=(0, 1))).transpose(2, 0, 1)
    entering, left = np.empty(len(later)), 0.0
    for k, chain in enumerate(later.tolist()):
        if opens[chain - 1]:
            left = found[starts[chain] - 1]
        entering[k] = left
        (a, b), (c, d) = turns[k].tolist()
        left = (a * left + b) / (c * left + d)
    follow(later, entering)
    return found


def sweep(odds: np.ndarray, lengths: np.ndarray, links) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of "toxic" for each word; ``odds`` holds the words' own, text after text."""
    t00, t01, t10, t11 = links
    backward = forward_odds(odds[::-1], lengths[::-1], (t00, t10, t01, t11))[::-1] / odds
    return forward_odds(odds, lengths, links), backward


def marginals_from(odds: np.ndarray, lengths: np.ndarray, links) -> np.ndarray:
    forward, backward = sweep(odds, lengths, links)
    both = forward * backward
    return both / (1 + both)


def statistics(marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Of each text: 1, its highest marginal, and the logarithms of 1 + their sum and their percentage."""
    out = np.zeros((len(lengths), 4))
    out[:, 0] = 1
    filled = np.flatnonzero(lengths)
    if len(filled):
        starts = (np.cumsum(lengths) - lengths)[filled]
        out[filled, 1] = np.maximum.reduceat(marginals, starts)
        total = np.add.reduceat(marginals, starts)
        out[filled, 2] = np.log1p(total)
        out[filled, 3] = np.log1p(100 * total / lengths[filled])
    return out


def telling_features(texts: list[np.ndarray], toxic: np.ndarray, has: np.ndarray, n_features: int) -> np.ndarray:
    """Numbers of the features whose texts are toxic far more often than texts are, beyond chance.

    ``texts`` holds word numbers and ``has`` the feature numbers of each word.
    """
    found = np.zeros((2, n_features + 1))
    for words, label in zip(texts, toxic, strict=True):
        found[label, np.unique(has[np.unique(words)])] += 1
    no, yes = found[:, :n_features]
    n = np.bincount(toxic, minlength=2)
    share, usual = yes / np.maximum(yes + no, 1), n[1] / n.sum()
    evidence = (yes * np.log(np.maximum(share, 1e-9) / usual)
                + no * np.log(np.maximum(1 - share, 1e-9) / (1 - usual)))
    ratio = (yes / n[1]) / ((no + 0.5) / n[0])
    return np.flatnonzero((evidence >= TELLING_EVIDENCE) & (ratio >= TELLING_RATIO) & (share > usual))


def train_toxicity(rows: list[tuple[str, int]]) -> ToxicityModel:
    """Fit on ``(text, toxic)`` rows; without both labels every score is the share of toxic rows."""
    toxic = np.array([int(bool(label)) for _, label in rows], int)
    if len(set(toxic.tolist())) < 2:
        share = float(toxic.mean()) if len(toxic) else 0.0
        logit = float(np.log((share * 0.98 + 0.01) / (0.99 - share * 0.98)))
        return ToxicityModel({}, -9.0, (1.0, 1.0, 1.0, 1.0), (logit, 0.0, 0.0, 0.0))
    word_numbers: dict[bytes, int] = {}
    texts = [np.array([word_numbers.setdefault(w, len(word_numbers)) for w in words_of(text)], np.int32)
             for text, _ in rows]
    lengths = np.array([len(words) for words in texts])
    numbers: dict[bytes, int] = {}
    has = np.full((len(word_numbers), 1 + len(PREFIX_LETTERS)), -1, np.int32)
    for word, k in word_numbers.items():
        for place, feature in enumerate(features(word)):
            has[k, place] = numbers.setdefault(feature, len(numbers))
    telling = telling_features(texts, toxic, has, len(numbers))
    column = np.full(len(numbers) + 1, -1, np.int32)
    column[telling] = np.arange(len(telling))
    words = np.concatenate(texts)
    owner, place = np.nonzero(column[has][words] >= 0)
    which = column[has[words[owner], place]]
    tags = np.zeros(len(words), bool)
    tags[owner] = np.repeat(toxic, lengths)[owner]
    names = {k: feature for feature, k in numbers.items() if column[k] >= 0}

    weights, links, bias = np.zeros(len(telling)), np.zeros(4), -3.0
    speed = np.full(len(telling) + 5, 1e-8)
    inner = np.ones(len(tags), bool)
    inner[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    inner = np.flatnonzero(inner)
    pairs = np.bincount(2 * tags[inner - 1] + tags[inner], minlength=4)
    for _ in range(STEPS):
        odds = np.exp(np.clip(bias + np.bincount(owner, weights[which], len(tags)), -30, 30))
        t = np.exp(links)
        forward, backward = sweep(odds, lengths, t)
        both = forward * backward
        wrong = tags - both / (1 + both)
        left, right = forward[inner - 1], odds[inner] * backward[inner]
        joint = np.array([t[0] + 0 * left, t[1] * right, t[2] * left, t[3] * left * right])
        expected = (joint / joint.sum(axis=0)).sum(axis=1)
        slope = np.r_[np.bincount(which, wrong[owner], len(telling)), pairs - expected, wrong.sum()] / len(rows)
        slope -= PENALTY * np.r_[weights, links, 0.0]
        speed += slope**2
        step = RATE * slope / np.sqrt(speed)
        weights, links, bias = weights + step[:-5], links + step[-5:-1], bias + step[-1]
    model = ToxicityModel({names[k]: float(w) for k, w in zip(telling.tolist(), weights, strict=True)}, float(bias),
                          tuple(np.exp(links).tolist()), ())
    odds = np.exp(np.clip(bias + np.bincount(owner, weights[which], len(tags)), -30, 30))
    x = statistics(marginals_from(odds, lengths, model.links), lengths)
    curve = np.zeros(4)
    for _ in range(25):  # Newton's method, with a small penalty
        p = 1 / (1 + np.exp(-x @ curve))
        spread = x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(4)
        curve = curve + np.linalg.solve(spread, x.T @ (toxic - p) - 0.1 * curve)
    return ToxicityModel(model.weights, model.bias, model.links, tuple(curve.tolist()))


def marginals_of(texts: list[list[bytes]], lengths: np.ndarray, model: ToxicityModel,
                 known: dict[bytes, float]) -> np.ndarray:
    """The probability of "toxic" for each word; ``known`` keeps odds of words from call to call."""
    def own(word: bytes) -> float:
        value = known.get(word)
        if value is None:
            if len(known) >= CACHED_WORDS:
                known.clear()
            total = model.bias + sum(model.weights.get(f, 0.0) for f in features(word))
            value = known[word] = float(np.exp(min(max(total, -30.0), 30.0)))
        return value

    odds = np.fromiter((own(word) for words in texts for word in words), float, int(lengths.sum()))
    return marginals_from(odds, lengths, model.links)


def score_batch(texts: list[list[bytes]], model: ToxicityModel, known: dict[bytes, float]):
    """Score of each text, its highest marginal, and the marginals and lengths behind them."""
    lengths = np.array([len(words) for words in texts], int)
    marginals = marginals_of(texts, lengths, model, known)
    x = statistics(marginals, lengths)
    return 1 / (1 + np.exp(-x @ np.array(model.curve))), x[:, 1], marginals, lengths


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``TEXTS_AT_ONCE`` rows, so that few texts are held as words at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted, spans`` for each row of ``docs``, from its whole text.

    ``spans`` lists the offending words as ``start:end`` in characters, neighbours joined.
    Null and blank texts have no words; their score is that of a text without any toxic
    word. Repeated rows are scored each for itself. Other columns are ignored.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = {}
        for part in in_parts(batches):
            texts = part.column("text").to_pylist()
            score, highest, marginals, lengths = score_batch([words_of(text) for text in texts], model, known)
            spans = []
            for text, top, end, length in zip(texts, highest, np.cumsum(lengths), lengths, strict=True):
                found = []
                if top > 0.5:
                    marked = marginals[end - length:end] > 0.5
                    for k, word in enumerate(_WORD.finditer(text)):
                        if marked[k] and k and marked[k - 1]:
                            found[-1][1] = word.end()
                        elif marked[k]:
                            found.append([word.start(), word.end()])
                spans.append(",".join(f"{a}:{b}" for a, b in found))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32)),
                 pa.array(spans, pa.string())], names=["doc_id", "score", "predicted", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scored, "doc_id long, score double, predicted int, spans string")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that score under one half, with all their columns."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = {}
        for part in in_parts(batches):
            score = score_batch([words_of(text.as_py()) for text in part.column("text")], model, known)[0]
            yield part.filter(pa.array(score < 0.5))

    return docs.mapInArrow(kept, docs.schema)


def trained_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of four of the five folds of the labelled documents.

    The training sample has both labels in like numbers, so scores are shifted to the share
    of toxic documents among all labelled ones.
    """
    learned = labels.where(fold("doc_id", 5) != 0)
    rows = distinct_texts(labelled_sample(docs, learned, "toxic", TRAIN_TEXTS))
    model = train_toxicity(rows)
    shares = dict(learned.where("toxic IS NOT NULL").groupBy("toxic").count().collect())
    sampled = Counter(label for _, label in rows)
    if len(sampled) < 2:
        return model
    shift = math.log(shares[1] / sampled[1]) - math.log(shares[0] / sampled[0])
    return replace(model, curve=(model.curve[0] + shift, *model.curve[1:]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the ``labels`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = trained_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              "predicted", "spans")
