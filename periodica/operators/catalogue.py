"""Catalogue and keyword-search replies: what the service offers, and how it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEARCH_HIT = "array<struct<series_code:string,series_name_th:string,series_name_eng:string," \
             "frequency:string>>"
CATEGORY = "array<struct<category_code:string,name_th:string,name_eng:string>>"


def search_hits(archive: DataFrame, search_terms: DataFrame) -> DataFrame:
    """One row per series returned by each archived keyword search, with the keyword."""
    hits = F.from_json(F.get_json_object("body", "$.result.series"), SEARCH_HIT)
    found = (archive.where(F.col("dataset") == "search")
             .select("source", "request_name", "fetched_at",
                     F.posexplode(hits).alias("rank", "hit")))
    terms = search_terms.select("request_name", "keyword")
    return (found.join(terms, "request_name", "left")
            .select("request_name", "keyword", "fetched_at", "source",
                    (F.col("rank") + 1).cast("int").alias("rank"),
                    F.col("hit.series_code").alias("series_code"),
                    F.col("hit.series_name_th").alias("series_name_th"),
                    F.col("hit.series_name_eng").alias("series_name_eng"),
                    F.col("hit.frequency").alias("frequency")))


def catalogue_categories(archive: DataFrame) -> DataFrame:
    """Categories per catalogue fetch day, marked ``added``, ``kept`` or ``dropped``
    against the previous catalogue fetch day (``added`` on the first day)."""
    cats = F.from_json(F.get_json_object("body", "$.result.category_list"), CATEGORY)
    listed = (archive.where(F.col("dataset") == "catalogue")
              .select("fetched_at", F.explode(cats).alias("c"))
              .groupBy("fetched_at", F.col("c.category_code").alias("category_code"))
              .agg(F.min("c.name_th").alias("name_th"), F.min("c.name_eng").alias("name_eng")))
    # Fetch days are calendar days: a small, bounded set ordered in one window.
    days = listed.select("fetched_at").distinct()
    days = days.withColumn("previous_fetched_at",
                           F.lag("fetched_at").over(Window.orderBy("fetched_at")))
    current = listed.join(days, "fetched_at")
    before = listed.select(F.col("fetched_at").alias("previous_fetched_at"), "category_code",
                           F.lit(True).alias("_was"))
    marked = current.join(before, ["previous_fetched_at", "category_code"], "left").select(
        "fetched_at", "previous_fetched_at", "category_code", "name_th", "name_eng",
        F.when(F.col("_was"), F.lit("kept")).otherwise(F.lit("added")).alias("change"))
    now = listed.select("fetched_at", "category_code")
    gone = (before.join(days, "previous_fetched_at")
            .join(now, ["fetched_at", "category_code"], "left_anti")
            .join(listed.select(F.col("fetched_at").alias("previous_fetched_at"),
                                "category_code", "name_th", "name_eng"),
                  ["previous_fetched_at", "category_code"])
            .select("fetched_at", "previous_fetched_at", "category_code", "name_th", "name_eng",
                    F.lit("dropped").alias("change")))
    return marked.unionByName(gone)
