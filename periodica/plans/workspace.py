"""Where jobs publish their tables.

Tables are written to the session catalog, in the database named by the Spark setting
``spark.periodica.database`` when it is set. Otherwise each session gets a database of
its own, created on first use, so a run never collides with files of an earlier run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DATABASE_SETTING = "spark.periodica.database"
_SESSION_DATABASES: dict[str, str] = {}


def output_database(spark: SparkSession) -> str:
    """The database this session writes its tables to (created if needed)."""
    named = spark.conf.get(DATABASE_SETTING, None)
    if named:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {named}")
        return named
    app = spark.sparkContext.applicationId
    if app not in _SESSION_DATABASES:
        name = f"periodica_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
        _SESSION_DATABASES[app] = name
    return _SESSION_DATABASES[app]


def table_name(spark: SparkSession, name: str) -> str:
    """``database.name`` in the session's output database."""
    return f"{output_database(spark)}.{name}"
