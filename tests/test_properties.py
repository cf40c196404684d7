"""Properties: parsers agree with a plain statement of the rule, dedup is idempotent,
results do not depend on input order, unkeyed equals keyed for one entity."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from periodica.functions.parsing import parse_number, parse_period
from periodica.operators import analytics as A
from periodica.operators import records as R
from periodica.plans.clean_job import clean_stages
from periodica.sources.tables import SourceTables
from tests.frames import data_dir, normalise

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def number_rule(raw):
    if raw is None:
        return None
    text = raw.replace(",", "").strip()
    if not NUMBER.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def period_rule(raw):
    if raw is None:
        return None
    if re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", raw):
        return dt.date(int(raw[:4]), int(raw[5:]), 1)
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", raw):
        try:
            day = dt.date.fromisoformat(raw)
        except ValueError:
            return None
        return day.replace(day=1)
    return None


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="0123456789,.-+eE \t\nx", max_size=12), min_size=1,
                max_size=40))
def test_parse_number_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = [r[0] for r in df.select(parse_number(F.col("raw"))).collect()]
    assert got == [number_rule(t) for t in texts]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.from_regex(r"[0-9]{4}-[0-9]{1,2}(-[0-9]{1,2})?", fullmatch=True),
                min_size=1, max_size=40))
def test_parse_period_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = [r[0] for r in df.select(parse_period(F.col("raw"))).collect()]
    assert got == [period_rule(t) for t in texts]


def test_dedup_is_idempotent(spark):
    kept = clean_stages(SourceTables(spark, data_dir("sf0.001"))).deduped
    again = R.dedup(kept)
    assert normalise(again.collect()) == normalise(kept.collect())


def test_long_table_ignores_input_order(spark, tmp_path):
    folder = data_dir("sf0.001")
    tables = SourceTables(spark, folder)
    shuffled = str(tmp_path / "shuffled")
    for name in ("raw_snapshots", "series_registry", "reporters", "metric_catalog",
                 "search_terms"):
        (tables.table(name).orderBy(F.rand(7)).repartition(5)
         .write.parquet(f"{shuffled}/{name}.parquet"))
    base = clean_stages(tables).long.collect()
    other = clean_stages(SourceTables(spark, shuffled)).long.collect()
    assert normalise(base) == normalise(other)


def test_unkeyed_equals_keyed_for_one_entity(spark):
    wide = clean_stages(SourceTables(spark, data_dir("sf0.001"))).wide
    one = wide.where(F.col("entity_code") == "natl")
    metrics = [c for c in wide.columns if c not in ("entity_code", "period")]
    keyed = A.yoy_growth(A.annual_rollup(one, metrics)).drop("entity_code")
    unkeyed = A.yoy_growth(A.annual_rollup(one.drop("entity_code"), metrics, keys=()),
                           keys=())
    assert normalise(keyed.collect()) == normalise(unkeyed.collect())
