"""Mixing documents to target weights of sources, languages and topics.

Words are counted for each cell of source, language and topic. Iterative proportional fitting
rakes the cells until their sums meet the target share of every source, language and topic,
with the words that a cell has as its upper bound. A group with fewer words than its share
gives all of them and the others make up for it, so a small group never shrinks the mix. A
document is kept with the probability of its cell: words to take over words there. A hash of
the document decides, so a run can be repeated.

The number of cells is bounded: sources that are neither among the largest nor given a target
share a fixed number of groups.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARGINS = ("source", "language", "topic")
EVEN_OUT = 0.7          # default targets: shares of words to this power
KEEP_WORDS = 0.7        # share of all words that the mix has
NAMED_VALUES = 200      # largest values of a margin that stand for themselves
OTHER_GROUPS = 20       # groups that further values of a margin are dealt into
ROUNDS, TOLERANCE = 500, 1e-3

# Passages that tell a topic; the first topic with one in the text counts.
TOPICS = (
    ("licences", ("Licensed under", "General Public License", "Permission is hereby granted")),
    ("tables", (" | ",)),
    ("contacts", ("@", "+1 (")),
)


def topic_of(text: Column) -> Column:
    """The topic of a text by its telling passages; ``prose`` without any."""
    topic = F.lit("prose")
    for name, passages in reversed(TOPICS):
        found = reduce(or_, (text.contains(passage) for passage in passages))
        topic = F.when(found, name).otherwise(topic)
    return topic


def words_in(text: Column) -> Column:
    """Words, counted by the spaces between them; every document has one at least."""
    spaces = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    return F.coalesce(spaces, F.lit(0)).cast("long") + 1


def reachable(shares: np.ndarray, words: np.ndarray, wanted: float) -> np.ndarray:
    """Words to take from each group: its share of ``wanted``, or all where it has fewer.

    What short groups lack is shared by the others in proportion to their shares.
    """
    amounts, open_ = np.zeros(len(words)), shares > 0
    rest = min(wanted, words[open_].sum())
    while open_.any():
        amounts[open_] = rest * shares[open_] / shares[open_].sum()
        short = open_ & (amounts >= words)
        if not short.any():
            break
        amounts[short] = words[short]
        rest -= words[short].sum()
        open_ &= ~short
    return amounts


def default_targets(words: np.ndarray, keep: float = KEEP_WORDS) -> np.ndarray:
    """Shares that favour small groups: shares of words to the power ``EVEN_OUT``.

    No share is larger than the group can give in a mix of the part ``keep`` of all words.
    """
    amounts = reachable(words**EVEN_OUT, words, keep * words.sum())
    return amounts / amounts.sum()


def rake(words: np.ndarray, groups: list[np.ndarray], amounts: list[np.ndarray]) -> np.ndarray:
    """Words to take from each cell so that every group of every margin gives its amount.

    ``groups`` holds each cell's group number in every margin. No cell gives more words than it
    has. Where margins contradict each other, the last step's mix is given.
    """
    open_ = words * (amounts[0].sum() / words.sum())
    for _ in range(ROUNDS):
        for group, amount in zip(groups, amounts, strict=True):
            sums = np.bincount(group, np.minimum(open_, words), len(amount))
            open_ = np.minimum(open_ * (amount / np.maximum(sums, 1e-300))[group], 1e12 * words)
        taken = np.minimum(open_, words)
        if all((np.abs(np.bincount(group, taken, len(amount)) - amount) <= TOLERANCE * amount).all()
               for group, amount in zip(groups, amounts, strict=True)):
            break
    return taken


def mix_documents(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None,
                  keep: float = KEEP_WORDS) -> DataFrame:
    """``docs`` with ``_source, _language, _topic, _words, _weight, _probability, _kept`` added.

    ``targets`` gives shares of words by margin and value; values that it leaves out share
    what remains in proportion to :func:`default_targets`. The mix has the part ``keep`` of all
    words, unless only values with a target of 0 are left to fill it. ``_weight`` is the share
    that a cell reaches. Null sources and languages are values of their own. Null and empty texts count one word. Repeated rows are kept or left
    together. Columns of ``docs`` are not changed, and none may bear one of the added names.
    """
    text = F.col("text")
    label = {"source": F.coalesce(F.col("source").cast("string"), F.lit("")),
             "language": F.coalesce(F.col("lang").cast("string"), F.lit("")), "topic": topic_of(text)}
    counted = docs.select(*(label[m].alias(m) for m in MARGINS), words_in(text).alias("words"))
    for margin in ("source", "language"):
        largest = [row[0] for row in docs.select(label[margin].alias("v")).groupBy("v").count()
                   .orderBy(F.desc("count"), "v").limit(NAMED_VALUES).collect()]
        largest = [*{*largest, *(targets or {}).get(margin, {})}]
        grouped = F.concat(F.lit("others "), F.pmod(F.xxhash64(F.col(margin)), F.lit(OTHER_GROUPS)).cast("string"))
        counted = counted.withColumn(margin, F.when(F.col(margin).isin(largest), F.col(margin)).otherwise(grouped))
        label[margin] = F.when(label[margin].isin(largest), label[margin]).otherwise(F.concat(
            F.lit("others "), F.pmod(F.xxhash64(label[margin]), F.lit(OTHER_GROUPS)).cast("string")))
    cells = sorted(tuple(row) for row in counted.groupBy(*MARGINS).agg(F.sum("words")).collect())
    words = np.array([cell[3] for cell in cells], float)
    spark = docs.sparkSession
    kind = "_source string, _language string, _topic string, _weight double, _probability double"
    if cells:
        groups, wanted = [], []
        for k, margin in enumerate(MARGINS):
            values, group = np.unique([cell[k] for cell in cells], return_inverse=True)
            had = np.bincount(group, words)
            share = default_targets(had, keep)
            named = (targets or {}).get(margin, {})
            given = np.array([named.get(value, np.nan) for value in values])
            open_ = np.isnan(given)
            room = max(0.0, 1 - np.nansum(given))
            share = np.where(open_, share * room / max(share[open_].sum(), 1e-300), given)
            groups.append(group)
            wanted.append((share, had))
        size = min(keep * words.sum(), *(had[share > 0].sum() for share, had in wanted))
        taken = rake(words, groups, [reachable(share, had, size) for share, had in wanted])
        weights, rates = taken / taken.sum(), taken / words
        rows = [(*cell[:3], float(w), float(p)) for cell, w, p in zip(cells, weights, rates, strict=True)]
    else:
        rows = []
    mixed = docs.withColumns({"_source": label["source"], "_language": label["language"],
                              "_topic": label["topic"], "_words": words_in(text)})
    # Named values and groups of others bound the number of cells, so the table can be broadcast.
    mixed = mixed.join(F.broadcast(spark.createDataFrame(rows, kind)), ["_source", "_language", "_topic"], "left")
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    return mixed.withColumn("_kept", chance < F.col("_probability"))


def mixed_to_weights(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the mix keeps, with the columns of ``docs``."""
    return mix_documents(docs, **options).where("_kept").select(*(docs[c] for c in docs.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's cell, weight and keeping probability, over the ``documents`` table."""
    mixed = mix_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    names = ("source", "language", "topic", "words", "weight", "probability", "kept")
    return mixed.select("doc_id", *(F.col(f"_{name}").alias(name) for name in names))
