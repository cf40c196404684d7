"""From located replies to the long table L: flatten, detect keys, project, parse, dedupe.

All steps are column expressions, aggregations and windows; the Python record search
(:mod:`periodica.functions.json_records`) has already run once per reply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodica.functions.parsing import parse_number, parse_period

LONG_COLUMNS = ["entity_code", "metric", "period", "value"]
ORDER_COLUMNS = ["source", "pos"]


def _first_key_containing(keys: F.Column, token: str) -> F.Column:
    """First key (document order) whose lower-cased text contains ``token``; NULL if none."""
    return F.get(F.filter(keys, lambda k: F.lower(k).contains(token)), 0)


def flatten_records(located: DataFrame) -> DataFrame:
    """One row per element of each located list: ``source, pos`` and the element's keys.

    ``pos`` is the 0-based position in the list; ``keys`` is empty for a non-object.
    Other columns of ``located`` ride along, and ``record`` keeps the key/value arrays.
    """
    others = [c for c in located.columns if c not in ("records", "n_records", "reply_unit")]
    return (located.select(*others, F.posexplode("records").alias("pos", "record"))
            .withColumn("pos", F.col("pos").cast("int"))
            .withColumn("keys", F.coalesce(F.col("record.k"), F.array().cast("array<string>"))))


def detect_keys(located: DataFrame) -> DataFrame:
    """Per series, the period and value keys of its very first record.

    The first record is position 0 of the series' reply with the smallest ``source`` among
    those whose list holds records, so this runs on replies, not on exploded records.
    """
    first = located.where(F.col("n_records") > 0).select(
        "series_code", "source",
        F.coalesce(F.col("records")[0]["k"], F.array().cast("array<string>")).alias("first_keys"))
    earliest = (first.groupBy("series_code")
                .agg(F.min(F.struct("source", "first_keys")).alias("_first")))
    keys = F.col("_first.first_keys")
    return earliest.select(
        "series_code",
        _first_key_containing(keys, "period").alias("period_key"),
        _first_key_containing(keys, "value").alias("value_key"))


def project_metric(located: DataFrame, keys: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each record's values under its series' period and value keys, as raw text.

    ``extra`` names columns of ``located`` to carry along.
    """
    with_keys = located.join(keys, "series_code", "left")
    flat = flatten_records(with_keys)

    def field(key: str) -> F.Column:
        # Position of the key among the record's keys (0 when absent; NULL record -> NULL).
        return F.get(F.col("record.v"), F.array_position(F.col("record.k"), F.col(key)) - 1)

    return flat.select(
        "series_code", "entity_code", "metric", "source", "pos",
        field("period_key").alias("period_raw"), field("value_key").alias("value_raw"), *extra)


def parse_records(projected: DataFrame) -> DataFrame:
    """Add ``period`` (first of month) and ``value`` (finite DOUBLE), NULL where unparsable."""
    return (projected
            .withColumn("period", parse_period(F.col("period_raw")))
            .withColumn("value", parse_number(F.col("value_raw"))))


def rejection_reason() -> F.Column:
    p, v = F.col("period").isNull(), F.col("value").isNull()
    return (F.when(p & v, F.lit("both")).when(p, F.lit("period")).when(v, F.lit("value")))


def reject_invalid(parsed: DataFrame) -> DataFrame:
    """Records whose period or value failed to parse, with the reason."""
    return (parsed.withColumn("reason", rejection_reason())
            .where(F.col("reason").isNotNull())
            .select("entity_code", "metric", "source", "pos", "period_raw", "value_raw",
                    "reason"))


def valid_records(parsed: DataFrame) -> DataFrame:
    """Records with both period and value parsed; zero and negative values stay."""
    return parsed.where(F.col("period").isNotNull() & F.col("value").isNotNull())


def dedup(valid: DataFrame, keep: str = "first",
          keys: tuple[str, ...] = ("entity_code", "metric", "period")) -> DataFrame:
    """One record per ``keys``: the first (or last) in ``(source, pos)`` order.

    ``row_number() == 1`` is planned with a partial window-group limit ahead of the
    shuffle, so a series that is fetched many times is reduced before it moves.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    order = [F.col(c).asc() for c in ORDER_COLUMNS] if keep == "first" else \
        [F.col(c).desc() for c in ORDER_COLUMNS]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (valid.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def union_series(frames: list[DataFrame]) -> DataFrame:
    """Stack per-metric long frames and keep rows equal in all four columns once."""
    stacked = frames[0].select(*LONG_COLUMNS)
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame.select(*LONG_COLUMNS))
    return stacked.distinct()


def pivot_wide(long: DataFrame, metrics: list[str],
               keys: tuple[str, ...] = ("entity_code",)) -> DataFrame:
    """Long to wide: one row per entity and month, one DOUBLE column per declared metric.

    The metric list is passed in, so every declared metric gets a column (NULL when L has
    no rows for it) and no discovery job runs. Months absent from every metric get no row.
    """
    wide = (long.groupBy(*keys, "period").pivot("metric", metrics)
            .agg(F.first("value", ignorenulls=True)))
    return wide.select(*keys, "period", *[F.col(m).cast("double").alias(m) for m in metrics])


def coverage(wide: DataFrame, keys: tuple[str, ...] = ("entity_code",)) -> DataFrame:
    """First month, last month and number of wide rows per entity."""
    return wide.groupBy(*keys).agg(F.min("period").alias("first_month"),
                                   F.max("period").alias("last_month"),
                                   F.count(F.lit(1)).alias("n_months"))
