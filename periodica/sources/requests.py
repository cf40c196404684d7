"""Planning the requests of one ingest run, and resuming a run that stopped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CATALOGUE_NAME = "series_catalog"
CATALOGUE_PATH = "/categorylist/category_list/"
SEARCH_PATH = "/search-series/"
OBSERVATIONS_PATH = "/observations/"
REPLY_CAP = 120

PLAN_COLUMNS = ["request_name", "path", "series_code", "keyword", "start_period",
                "end_period", "sort_by"]


def _iso(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def observation_windows(registry: DataFrame, run_day: Column,
                        default_window: int = REPLY_CAP) -> DataFrame:
    """Each registered series' requested months cut into windows of at most the reply cap.

    Months run from ``requested_from`` to ``requested_to`` (open ends stop at the run
    day). A window starts on its first month's first day and ends on its last month's
    last day, never after the series' end. With two windows or more the request name gets
    ``_p<n>``, zero-padded to the digit count of the window count so names sort in order.
    """
    start = F.trunc(F.col("requested_from").try_cast("date"), "month")
    stop = F.coalesce(F.col("requested_to").try_cast("date"), run_day)
    size = F.coalesce(F.col("window_months"), F.lit(default_window))
    months = (F.year(stop) * 12 + F.month(stop)) - (F.year(start) * 12 + F.month(start)) + 1
    planned = registry.select("prefix", "series_code", start.alias("_start"),
                              stop.alias("_stop"), size.alias("_size"),
                              months.alias("_months"))
    planned = planned.where(F.col("_months") > 0).withColumn(
        "_windows", F.ceil(F.col("_months") / F.col("_size")).cast("int"))
    windows = planned.select("*", F.explode(F.sequence(F.lit(0), F.col("_windows") - 1))
                             .alias("_i"))
    first_day = F.add_months(F.col("_start"), F.col("_i") * F.col("_size"))
    last_day = F.least(F.last_day(F.add_months(first_day, F.col("_size") - 1)), F.col("_stop"))
    suffix = F.concat(F.lit("_p"), F.lpad((F.col("_i") + 1).cast("string"),
                                          F.length(F.col("_windows").cast("string")), "0"))
    name = F.when(F.col("_windows") >= 2, F.concat(F.col("prefix"), suffix)) \
        .otherwise(F.col("prefix"))
    return windows.select(name.alias("request_name"), F.lit(OBSERVATIONS_PATH).alias("path"),
                          "series_code", F.lit(None).cast("string").alias("keyword"),
                          _iso(first_day).alias("start_period"),
                          _iso(last_day).alias("end_period"), F.lit("asc").alias("sort_by"))


def request_plan(registry: DataFrame, search_terms: DataFrame, run_day: dt.date | str,
                 default_window: int = REPLY_CAP) -> DataFrame:
    """Every request of one ingest run: the catalogue, each keyword search, and the
    observation windows of every registered series."""
    spark = registry.sparkSession
    day = F.lit(str(run_day)).cast("date")
    none = F.lit(None).cast("string")
    catalogue = spark.range(1).select(F.lit(CATALOGUE_NAME).alias("request_name"),
                                      F.lit(CATALOGUE_PATH).alias("path"), *[
                                          none.alias(c) for c in PLAN_COLUMNS[2:]])
    searches = search_terms.select("request_name", F.lit(SEARCH_PATH).alias("path"),
                                   none.alias("series_code"), "keyword",
                                   none.alias("start_period"), none.alias("end_period"),
                                   none.alias("sort_by"))
    return (catalogue.unionByName(searches)
            .unionByName(observation_windows(registry, day, default_window))
            .select(*PLAN_COLUMNS))


def request_params(plan: DataFrame) -> Column:
    """The query parameters of a planned request as a string map (NULL entries dropped)."""
    pairs = F.map_from_entries(F.filter(F.array(*[
        F.struct(F.lit(c).alias("key"), F.col(c).alias("value"))
        for c in ("series_code", "start_period", "end_period", "sort_by", "keyword")]),
        lambda e: e["value"].isNotNull()))
    return pairs


def pending_requests(plan: DataFrame, raw: DataFrame, run_day: dt.date | str) -> DataFrame:
    """Planned requests of ``run_day`` with no successful landed reply on that day yet.

    Fetching and landing exactly these completes the day; an empty result means done.
    """
    day = F.lit(str(run_day)).cast("date")
    landed = raw.where((F.col("fetched_at") == day) & (F.col("status") == 200)
                       & F.col("error").isNull() & F.col("body").isNotNull()) \
        .select("request_name")
    return plan.join(landed, "request_name", "left_anti").select(*PLAN_COLUMNS)


def open_months(registry: DataFrame, answered: DataFrame, run_day: dt.date | str) -> DataFrame:
    """``series_code, period``: each series' requested months that no reply has answered yet.

    ``answered`` holds ranges of months, ``series_code, first, last``. Months run from
    ``requested_from`` to ``requested_to``, or to the run day's month if that is earlier.
    """
    this_month = F.trunc(F.lit(str(run_day)).cast("date"), "month")
    start = F.trunc(F.col("requested_from").try_cast("date"), "month")
    stop = F.least(F.trunc(F.col("requested_to").try_cast("date"), "month"), this_month)

    def months(first: Column | str, last: Column | str) -> Column:
        return F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("period")

    wanted = registry.select("series_code", start.alias("_from"), stop.alias("_to")).where("_from <= _to")
    known = answered.select("series_code", months("first", "last")).distinct()
    return wanted.select("series_code", months("_from", "_to")).join(known, ["series_code", "period"], "left_anti")


def open_windows(registry: DataFrame, months: DataFrame, default_window: int = REPLY_CAP) -> DataFrame:
    """Requests for the given ``series_code, period`` alone, in as few windows as the cap allows.

    Neighbouring months share a window. Its first month is part of the request name, so a
    window requested again later replaces only itself.
    """
    by_month = Window.partitionBy("series_code").orderBy("period")
    number = F.year("period") * 12 + F.month("period")
    runs = months.withColumn("_run", number - F.row_number().over(by_month))
    place = F.row_number().over(Window.partitionBy("series_code", "_run").orderBy("period")) - 1
    size = F.when(F.col("window_months") > 0, F.col("window_months")).otherwise(default_window)
    windows = (runs.withColumn("_place", place).join(registry.select("series_code", "prefix", size.alias("_size")), "series_code")
               .groupBy("series_code", "prefix", "_run", F.floor(F.col("_place") / F.col("_size")).alias("_window"))
               .agg(F.min("period").alias("_first"), F.max("period").alias("_last")))
    return windows.select(
        F.concat("prefix", F.lit("_p"), F.date_format("_first", "yyyyMM")).alias("request_name"),
        F.lit(OBSERVATIONS_PATH).alias("path"), "series_code", F.lit(None).cast("string").alias("keyword"),
        _iso(F.col("_first")).alias("start_period"), _iso(F.last_day("_last")).alias("end_period"),
        F.lit("asc").alias("sort_by"))
