"""Wall-clock landing times behave the same whatever the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from periodica.session import wall_clock
from periodica.streaming.landing import landing_hour
from tests.archive_builder import RAW_SCHEMA, landing, reply


def test_wall_clock_literals_and_hours_ignore_the_session_zone(spark):
    landed = dt.datetime(2026, 7, 1, 6, 30)
    # Made-up landings: one in the hour of interest, one a second before it.
    rows = [landing(1, "obs_a", "2026-07-01", reply([]), landed=landed),
            landing(2, "obs_b", "2026-07-01", reply([]),
                    landed=dt.datetime(2026, 7, 1, 5, 59, 59))]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Bangkok", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            raw = spark.createDataFrame(rows, RAW_SCHEMA)
            kept = raw.where(F.col("landed_at") >= wall_clock(dt.datetime(2026, 7, 1, 6, 0)))
            assert [r["snapshot_id"] for r in kept.collect()] == [1]
            hours = sorted(r[0] for r in raw.select(landing_hour(F.col("landed_at"))).collect())
            assert hours == [dt.datetime(2026, 7, 1, 5, 0), dt.datetime(2026, 7, 1, 6, 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
