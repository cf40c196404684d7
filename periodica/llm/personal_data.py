"""Personal data in texts: exact patterns, and boosted trees over wider candidates.

Four kinds are certain by their form: e-mail addresses, IP addresses, card numbers with a
right check digit and international phone numbers. Wide generators propose further spans,
which may overlap: runs of digits and separators, and words around an at sign however
written. Gradient-boosted trees judge a candidate by its format and by the characters beside
it. They learn from the certain phone numbers and addresses of the corpus, rewritten as they
stand without country code or at sign, against harmless numbers and words in the same places.
Examples are counted by combination of features, so that they are a small table whatever the
corpus. A threshold calibrated for precision on held-out examples selects which of the open
candidates are taken as well.

Everything on the texts runs as built-in column expressions. The trees become one, too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from periodica.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
# Runs are possessive and begin where a run of their characters begins (or where the last
# match ended), which finds the same matches as the plain patterns in linear time.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATES = {
    "number": r"(?<![0-9])[+(]{0,2}[0-9](?:[\x20().-]{0,2}[0-9]){6,40}+",
    "contact": r"(?<![^\s@\[(])[^\s@\[(]{1,64}+\s?(?:@|\[at\]|\(at\))\s?[^\s@]{3,64}+",
}
FEATURES = ("number", "digits", "spaces", "dots", "dashes", "plus", "parentheses", "host", "before", "after")
HOST = r"(?:@|\[at\]|\(at\))\s?(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
# Dates, amounts, article numbers and the like, which stand where phone numbers do.
HARMLESS = ("2024-05-17", "2024-05-17 10", "17.05.2024", "17.05.2024 10", "2014-2026", "1234567", "1234567.89", "1 234 567",
            "1.234.567", "12 345 678", "1 234 567 890", "1.234.567.890", "1234567890", "978-3-16-148410-0", "9783161484100")
LETTER, DIGIT = 2, 3    # values of the features before and after
HELD_OUT = 5            # one in so many examples sets the threshold
ROUNDS, SHRINKAGE, LEAST_ROWS = 40, 0.3, 5
PRECISION = 0.95        # wanted among the candidates above the threshold
TAG = "[REDACTED]"
SUM_BLOCK = 32          # numbers that are summed up together
PIECE = 16_384          # characters of a text that are redacted together


def _let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), body)[0]


def sums_before(numbers: Column) -> Column:
    """For each number, the sum of those before it.

    An aggregate copies what it carries at every step, so sums are carried through short
    blocks, and from block to block.
    """
    def sums(some, first):
        carried = F.aggregate(some, F.array(first), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))
        return F.slice(carried, 1, F.size(some))

    def over(blocks):
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, n: total + n))
        return F.flatten(F.zip_with(blocks, sums(totals, F.lit(0)), sums))

    blocks = F.transform(F.sequence(F.lit(0), (F.size(numbers) / SUM_BLOCK).cast("int")), lambda k: F.slice(numbers, k * SUM_BLOCK + 1, SUM_BLOCK))
    return _let(blocks, over)


def counts_below(points: Column, values: Column, or_equal: bool) -> Column:
    """For each of the ascending ``points``, how many ``values`` are less than it, or equal to it."""
    def marks(some, counts):
        return F.transform(some, lambda at: F.struct(
            at.cast("long").alias("at"), F.lit(int(counts != or_equal)).alias("turn"), F.lit(int(counts)).alias("counts")))

    def counted(ordered):
        with_sums = F.zip_with(ordered, sums_before(ordered["counts"]), lambda mark, n: F.struct(mark["counts"].alias("counts"), n.alias("n")))
        return F.filter(with_sums, lambda mark: mark["counts"] == 0)["n"]

    return _let(F.sort_array(F.concat(marks(values, True), marks(points, False))), counted)


def found_spans(text: Column, pattern: str, present: Column, valid=lambda value: F.lit(True)) -> Column:
    """``start, end, value, before, after`` of each valid match, leftmost first, in characters.

    ``before`` and ``after`` are the characters beside it, empty at the ends of the text. What
    stands between the matches gives their places. ``present`` is a cheap test that is true
    wherever there can be a match.
    """
    def spans(parts):
        gaps, values = parts["gaps"], parts["values"]
        widths = F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.coalesce(F.length(value), F.lit(0)))
        matches = F.arrays_zip(
            values.alias("value"), F.slice(gaps, 1, F.size(values)).alias("gap"), F.slice(gaps, 2, F.size(values)).alias("next_gap"),
            F.slice(F.concat(F.array(F.lit("")), values), 1, F.size(values)).alias("last_value"),
            F.slice(F.concat(values, F.array(F.lit(""))), 2, F.size(values)).alias("next_value"),
            F.slice(sums_before(widths), 1, F.size(values)).alias("sum"))
        return F.transform(F.filter(matches, lambda m: valid(m["value"])), span)

    def span(m):
        start = m["sum"] + F.length(m["gap"])
        return F.struct(start.alias("start"), (start + F.length(m["value"])).alias("end"), m["value"].alias("value"),
                        F.right(F.when(m["gap"] == "", m["last_value"]).otherwise(m["gap"]), F.lit(1)).alias("before"),
                        F.left(F.when(m["next_gap"] == "", m["next_value"]).otherwise(m["next_gap"]), F.lit(1)).alias("after"))

    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("values"))
    return F.when(present, _let(parts, spans)).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, less 9 if over 9; the sum ends in 0."""
    def worth(place):
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * (2 - place % 2)
        return digit - F.when(digit > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, k: s + worth(k).cast("int")) % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), lambda part: part.rlike(
        r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])$")),
    "card": lambda value: F.length(_digits(value)).between(16, 19) & _passes_luhn(_digits(value)),
    "phone": lambda value: F.length(_digits(value)).between(8, 15),
}


def _listed(kind: str) -> Column:
    return F.transform(f"_{kind}", lambda span: F.concat_ws(
        ":", F.lit(kind), span["start"].cast("string"), span["end"].cast("string")))


def features(span: Column, kind: str) -> list[Column]:
    """Small whole numbers, in the order of ``FEATURES``."""
    value = span["value"]

    def count(characters):
        return F.least(F.length(value) - F.length(F.translate(value, characters, "")), F.lit(4))

    def beside(character):
        return (F.when(character == "", 0).when(character.rlike(r"\s"), 1).when(character.rlike(r"\p{L}"), 2)
                .when(character.rlike("[0-9]"), 3).when(character.isin("\"", "'", "="), 4).otherwise(5))

    host = value.rlike(HOST).cast("int") if kind == "contact" else F.lit(0)
    return [F.lit(int(kind == "number")), F.least(F.length(_digits(value)), F.lit(20)), count(" "), count("."),
            count("-"), count("+"), count("("), host, beside(span["before"]), beside(span["after"])]


def number_features(value: str, before: int, after: int) -> tuple[int, ...]:
    """What :func:`features` gives for a number."""
    return (1, min(sum(map(str.isdigit, value)), 20), *(min(value.count(c), 4) for c in " .-+("), 0, before, after)


def national_forms(phone: str) -> set[str]:
    """An international phone number as written inside its country; none if its code is not set apart."""
    national = re.sub(r"^\+[0-9]{1,3}[ .-]*(?=\()|^\+[0-9]{1,3}[ .-]+", "", phone)
    if national.startswith("+"):
        return set()
    groups = re.findall("[0-9]+", national)
    forms = {national} | ({mark.join(groups) for mark in " .-"} if len(groups) > 1 else set())
    return {form for form in forms if sum(map(str.isdigit, form)) >= 7}


def examples(x: tuple[int, ...], known: bool, phone: str) -> list[tuple[tuple[int, ...], bool]]:
    """``(features, personal)`` of the examples that one candidate gives.

    ``phone`` is the candidate if it is a certain phone number. An open candidate is an
    example only where it is surely harmless: inside a word, too long, or without a host.
    """
    number, digits, *_, host, before, after = x
    if not known:
        harmless = digits > 15 or {before, after} & {LETTER, DIGIT} if number else not host
        return [(x, False)] if harmless else []
    if phone:
        forms = national_forms(phone)
        return ([(number_features(form, before, after), True) for form in forms]
                + [(number_features(form, *sides), False) for form in forms for sides in ((LETTER, after), (before, LETTER))]
                + [(number_features(form, before, after), False) for form in HARMLESS])
    if not number and host:
        spaced = [(*x[:2], min(x[2] + k, 4), *x[3:]) for k in range(3)]
        return [(y, True) for y in spaced] + [
            ((*y[:3], dots, *y[4:7], 0, before, after), False) for y in spaced for dots in (0, 1)]
    return []


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_base`` (an array of spans by kind) and ``_open`` (candidates with features)."""
    text = F.coalesce("text", F.lit(""))
    digit, at = F.col("text").rlike("[0-9]"), F.col("text").contains("@")
    hints = {"email": at, "ip": digit & F.col("text").contains("."), "card": digit, "phone": digit & F.col("text").contains("+"),
             "number": digit, "contact": at | F.col("text").contains("[at]") | F.col("text").contains("(at)")}
    found = {kind: found_spans(text, PATTERNS[kind], hints[kind], VALID[kind]) for kind in KINDS}
    spans = docs.withColumns({f"_{kind}": F.transform(found[kind], lambda s: F.struct(s["start"], s["end"])) for kind in KINDS})
    settled = F.concat(*(F.col(f"_{kind}") for kind in KINDS))

    def key(span):
        return F.shiftleft(span["start"].cast("long"), 32) + span["end"]

    def judged(kind):
        def compared(candidates):
            touched = F.zip_with(counts_below(candidates["end"], settled["start"], False),
                                 counts_below(candidates["start"], settled["end"], True), lambda begun, over: begun > over)
            keys, phones = F.transform(candidates, key), F.transform("_phone", key)
            phone = F.zip_with(counts_below(keys, phones, True), counts_below(keys, phones, False), lambda upto, below: upto > below)
            return F.transform(F.arrays_zip(candidates.alias("span"), touched.alias("known"), phone.alias("phone")), candidate)

        def candidate(c):
            span = c["span"]
            return F.struct(
                span["start"].alias("start"), span["end"].alias("end"), c["known"].alias("known"),
                # The form of a certain phone number; its digits do not matter.
                F.when(c["phone"], F.regexp_replace(span["value"], "[0-9]", "0")).otherwise("").alias("phone"),
                (F.pmod(F.xxhash64(span["value"], span["start"]), F.lit(HELD_OUT)) == 0).alias("held"),
                F.array(*(f.cast("int") for f in features(span, kind))).alias("x"))
        return _let(found_spans(text, CANDIDATES[kind], hints[kind]), compared)

    return spans.withColumn("_open", F.concat(judged("number"), judged("contact")))


def boost(cells: list[tuple[tuple[int, ...], int, int]],
          held: list[tuple[tuple[int, ...], int, int]]) -> tuple[list[tuple], float]:
    """Trees and threshold from ``(features, personal, all)`` counts of each feature combination.

    A tree is ``(feature, limit, below, above)`` with a leaf value or another tree on each
    side; trees are two splits deep. The threshold is the least score at which the held-out
    examples of that score, and all above it, are personal with the wanted ``PRECISION``.
    """
    scores = [0.0] * len(cells)

    def leaf(rows):
        p = {k: 1 / (1 + math.exp(-scores[k])) for k in rows}
        pull = sum(cells[k][1] - cells[k][2] * p[k] for k in rows)
        mass = sum(cells[k][2] * p[k] * (1 - p[k]) for k in rows) + 1.0
        return pull, mass

    def grow(rows, depth):
        pull, mass = leaf(rows)
        best = (pull * pull / mass + 1e-9, None)
        for f in range(len(FEATURES)) if depth else ():
            for limit in sorted({cells[k][0][f] for k in rows})[:-1]:
                sides = [k for k in rows if cells[k][0][f] <= limit], [k for k in rows if cells[k][0][f] > limit]
                if min(sum(cells[k][2] for k in side) for side in sides) >= LEAST_ROWS:
                    gain = sum(a * a / b for a, b in map(leaf, sides))
                    if gain > best[0]:
                        best = (gain, (f, limit, sides))
        if best[1] is None:
            return SHRINKAGE * pull / mass
        f, limit, sides = best[1]
        return f, limit, grow(sides[0], depth - 1), grow(sides[1], depth - 1)

    trees = []
    for _ in range(ROUNDS if cells else 0):
        tree = grow(list(range(len(cells))), 2)
        trees.append(tree)
        scores = [score + value_of(tree, cell[0]) for score, cell in zip(scores, cells, strict=True)]
    known = total = 0
    threshold = math.inf
    by_score: dict[float, Counter] = {}
    for x, k, n in held:
        by_score.setdefault(score_of(trees, x), Counter()).update(known=k, total=n)
    for score, count in sorted(by_score.items(), reverse=True):
        known, total = known + count["known"], total + count["total"]
        if min(known / total, count["known"] / count["total"]) >= PRECISION:
            threshold = score - 1e-9    # sums of the same leaves may differ in the last digit
    return trees, threshold


def value_of(tree, x) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if x[tree[0]] <= tree[1] else tree[3]
    return tree


def score_of(trees, x) -> float:
    return sum(value_of(tree, x) for tree in trees)


def _expression(tree, x: Column) -> Column:
    if not isinstance(tree, tuple):
        return F.lit(float(tree))
    return F.when(x[tree[0]] <= tree[1], _expression(tree[2], x)).otherwise(_expression(tree[3], x))


def personal_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with spans in characters: ``_email, _ip, _card, _phone`` and ``_other``.

    The first four are certain by their form. ``_other`` holds the further candidates that
    the trees select. Null and empty texts have no spans, and repeated rows are treated each
    for itself. No column of ``docs`` may bear one of the added names.
    """
    # Each feature has at most 21 values and phone numbers have few forms, so there are few
    # combinations in any corpus.
    rows = (docs.select("_open").where(F.size("_open") > 0).select(F.explode("_open").alias("c"))
            .groupBy("c.x", "c.known", "c.phone", "c.held").agg(F.count("*").alias("n")).collect())
    counts: dict[bool, dict[tuple[int, ...], Counter]] = {False: {}, True: {}}
    for row in rows:
        for x, personal in examples(tuple(row["x"]), row["known"], row["phone"]):
            counts[row["held"]].setdefault(x, Counter()).update(personal=row["n"] * personal, all=row["n"])
    trees, threshold = boost(*(sorted((x, n["personal"], n["all"]) for x, n in counts[held].items()) for held in (False, True)))

    def selected(c):
        if not trees or math.isinf(threshold):
            return F.lit(False)
        return ~c["known"] & (reduce(add, (_expression(tree, c["x"]) for tree in trees)) >= threshold)

    return docs.withColumn("_other", F.transform(F.filter("_open", selected), lambda c: F.struct(c["start"], c["end"]))).drop("_open")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by ``TAG``.

    Overlapping spans become one. ``n_chars``, if there is such a column, follows the text.
    """
    columns = docs.columns
    found = personal_spans(with_spans(docs))
    spans = F.array_sort(F.concat(*(F.col(f"_{kind}") for kind in (*KINDS, "other"))))

    def redacted(piece):
        """A piece of the text; a span that crosses its start was marked in the piece before."""
        first, last = piece["first"], piece["first"] + PIECE

        def between(done, until):
            return F.substring(piece["text"], done["end"] - first + 1, until - done["end"])

        def cut(done, span):
            end = F.greatest(done["end"], span["end"]).alias("end")
            return F.when(span["start"] < done["end"], F.struct(done["text"].alias("text"), end)).otherwise(
                F.struct(F.concat(done["text"], between(done, span["start"]), F.lit(TAG)).alias("text"), end))

        inside = F.filter("_spans", lambda s: (s["end"] > first) & (s["start"] < last))
        return F.aggregate(inside, F.struct(F.lit("").alias("text"), first.alias("end")), cut, lambda done: F.concat(
            done["text"], F.when(done["end"] < last, between(done, last)).otherwise("")))

    firsts = F.sequence(F.lit(0), F.length("text"), F.lit(PIECE))
    pieces = F.transform(firsts, lambda first: F.struct(
        first.alias("first"), F.substring(F.col("text"), first + 1, F.lit(PIECE)).alias("text")))
    tail = F.array_join(F.transform(pieces, redacted), "")
    clean = found.withColumn("_spans", spans).withColumn(
        "text", F.when(F.size("_spans") > 0, tail).otherwise(F.col("text")))
    if "n_chars" in columns:
        clean = clean.withColumn("n_chars", F.when(F.size("_spans") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
                                 .otherwise(F.col("n_chars")))
    return clean.select(*columns)


def list_spans(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data for each row of ``docs``.

    ``doc_id, n_email, n_ip, n_card, n_phone``, ``base_sha256`` (a digest of the certain
    spans) and ``spans`` (all spans, as ``kind:start:end``, by kind and place).
    """
    found = personal_spans(cut_lineage(with_spans(docs.select("doc_id", "text")).drop("text")))

    def listed(kinds):
        return F.array_join(F.concat(*map(_listed, kinds)), ",")

    return found.select("doc_id", *(F.size(f"_{kind}").cast("long").alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(listed(KINDS).cast("binary"), 256).alias("base_sha256"), listed((*KINDS, "other")).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the ``documents`` table."""
    return list_spans(spark.read.parquet(f"{folder}/documents.parquet"))
