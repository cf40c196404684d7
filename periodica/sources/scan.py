"""Attach archived observation replies to their registered series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OBSERVATIONS_PATH = "/observations/"
WINDOW_SUFFIX = r"_p[0-9]+$"

SCAN_COLUMNS = ["source", "snapshot_id", "series_code", "entity_code", "metric",
                "fetched_at", "body"]


def series_stem(request_name: F.Column) -> F.Column:
    """The request name without a trailing window suffix ``_p<digits>``."""
    return F.regexp_replace(request_name, WINDOW_SUFFIX, "")


def _match_registry(archive: DataFrame, registry: DataFrame) -> DataFrame:
    """Each observation reply with its series, as two equi-joins on the registry prefix.

    A request name matches a prefix exactly, or as the prefix followed by ``_p<digits>``.
    The exact match wins when both exist. Both joins are equi-joins on a small
    dimension table, which adaptive execution broadcasts when its measured size allows.
    """
    reg = registry.select("prefix", "series_code", "entity_code", "metric")
    exact = reg.select(*[F.col(c).alias(f"x_{c}") for c in reg.columns])
    stem = reg.select(*[F.col(c).alias(f"s_{c}") for c in reg.columns])
    obs = (archive.where(F.col("path") == OBSERVATIONS_PATH)
           .withColumn("_stem", series_stem(F.col("request_name"))))
    joined = (obs
              .join(exact, obs["request_name"] == exact["x_prefix"], "left")
              .join(stem, (obs["_stem"] == stem["s_prefix"])
                    & (obs["_stem"] != obs["request_name"]), "left"))
    use_exact = F.col("x_prefix").isNotNull()
    for c in ("prefix", "series_code", "entity_code", "metric"):
        joined = joined.withColumn(c, F.when(use_exact, F.col(f"x_{c}")).otherwise(F.col(f"s_{c}")))
    return joined.drop(*[c for c in joined.columns if c.startswith(("x_", "s_"))], "_stem")


def raw_scan(archive: DataFrame, registry: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Observation replies of the archive that belong to a registered series.

    ``archive`` is the output of :func:`periodica.sources.landing.raw_landing`; ``extra``
    names archive columns to carry along (such as the request ``params``).
    """
    return (_match_registry(archive, registry)
            .where(F.col("series_code").isNotNull())
            .select(*SCAN_COLUMNS, *extra))


def orphan_snapshots(archive: DataFrame, registry: DataFrame) -> DataFrame:
    """Archived observation replies whose request name matches no registered series."""
    return (_match_registry(archive, registry)
            .where(F.col("series_code").isNull())
            .select("source", "request_name", "fetched_at"))
