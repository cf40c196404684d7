"""Shared Spark session for the tests (local, small shuffle count, private checkpoint folder)."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from periodica.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("periodica-tests")
               .config("spark.sql.shuffle.partitions", "8"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    scratch = tempfile.mkdtemp(prefix="periodica-tests-")
    builder = builder.config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()
