"""Fetching planned requests from the statistics service, on the executors.

Requests are spread over ``parallelism`` partitions, which bounds how many calls run
at once; each partition reuses one connection setup and retries inside the task, so a
Spark task retry repeats at most that partition's requests. The API key is read from
the executor's environment inside the task and never enters a column or a plan.

A *transport* performs one HTTP GET: ``transport(request, timeout) -> (status, text)``,
where ``request`` is the planned row as a dict (path, params and any extra columns).
It raises :class:`TransportError` when no reply arrives. Tests inject their own.
"""

from __future__ import annotations

import json
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodica.sources.requests import request_params

# Functions of this module run inside Python workers; ship them by value so that
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_TIMEOUT = 30.0
DEFAULT_ATTEMPTS = 3
EXCERPT = 500
REQUESTS_AT_ONCE = 256      # requests whose replies a task holds before it passes them on

FETCH_FIELDS = [T.StructField("status", T.IntegerType()),
                T.StructField("attempts", T.IntegerType()),
                T.StructField("body", T.StringType()),
                T.StructField("error", T.StringType())]


class TransportError(Exception):
    """No reply arrived (connection error, timeout)."""


Transport = Callable[[dict, float], tuple[int, str]]


def http_transport(base_url: str, key_variable: str = "PERIODICA_API_KEY") -> Transport:
    """A transport doing a real GET with the bare key in the ``Authorization`` header.

    Driver and executors read the key from the environment variable ``key_variable``. Without it
    a run stops before its first request (see :func:`ensure_ready`), and no request is sent.
    """

    def ready() -> None:
        if not os.environ.get(key_variable):
            raise ValueError(f"set {key_variable} to the API key of the statistics service")

    def get(request: dict, timeout: float) -> tuple[int, str]:
        ready()
        key = os.environ[key_variable]
        query = urllib.parse.urlencode(request.get("params") or {})
        url = f"{base_url}{request['path']}" + (f"?{query}" if query else "")
        headers = {"Accept": "application/json",
                   "Authorization": key}
        try:
            with urllib.request.urlopen(urllib.request.Request(url, headers=headers),
                                        timeout=timeout) as reply:
                return reply.status, reply.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as failed:
            return failed.code, failed.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError) as lost:
            raise TransportError(str(lost)) from lost

    get.ready = ready
    return get


def ensure_ready(transport: Transport) -> None:
    """Let a transport with a function ``ready`` refuse a run, before anything is planned."""
    if ready := getattr(transport, "ready", None):
        ready()


def backoff_seconds(attempt: int, low: float = 2.0, high: float = 30.0) -> float:
    """Exponential wait after failed attempt ``attempt`` (1-based), bounded to [low, high]."""
    return float(min(high, max(low, 2.0 ** attempt)))


def fetch_one(request: dict, transport: Transport, attempts: int = DEFAULT_ATTEMPTS,
              timeout: float = DEFAULT_TIMEOUT,
              sleep: Callable[[float], None] = time.sleep) -> tuple:
    """(status, attempts, body, error) for one request under the retry policy.

    No reply and HTTP error statuses are retried up to ``attempts`` times; a 2xx reply
    that is not JSON fails at once, reporting status, URL and an excerpt of the reply.
    """
    status, error = None, None
    for attempt in range(1, attempts + 1):
        try:
            status, text = transport(request, timeout)
        except TransportError as lost:
            status, error = None, f"no reply: {lost}"
        else:
            if 200 <= status < 300:
                try:
                    json.loads(text)
                except ValueError:
                    query = urllib.parse.urlencode(request.get("params") or {})
                    return (status, attempt, None,
                            f"non-JSON reply (status={status}) from {request['path']}?{query}:"
                            f" {text[:EXCERPT]}")
                return status, attempt, text, None
            error = f"HTTP {status}: {(text or '')[:EXCERPT]}"
        if attempt < attempts:
            sleep(backoff_seconds(attempt))
    return status, attempts, None, f"{error} after {attempts} attempts"


def _fetch_partitions(frames: Iterator[pd.DataFrame], transport: Transport, attempts: int,
                      timeout: float, sleep) -> Iterator[pd.DataFrame]:
    for frame in (whole.iloc[start:start + REQUESTS_AT_ONCE]
                  for whole in frames for start in range(0, len(whole), REQUESTS_AT_ONCE)):
        results = [fetch_one(row, transport, attempts, timeout, sleep)
                   for row in frame.to_dict("records")]
        out = frame.copy()
        out["status"] = pd.array([r[0] for r in results], dtype="Int32")
        out["attempts"] = pd.array([r[1] for r in results], dtype="Int32")
        out["body"] = [r[2] for r in results]
        out["error"] = [r[3] for r in results]
        yield out


def fetch_json(plan: DataFrame, transport: Transport, attempts: int = DEFAULT_ATTEMPTS,
               timeout: float = DEFAULT_TIMEOUT, parallelism: int = 8,
               sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch every planned request; adds ``params``, ``status``, ``attempts``, ``body``, ``error``.

    Fetching has side effects and Spark is lazy: land the result once (see
    :func:`periodica.sources.landing.land_raw`) and read the landed table afterwards.
    """
    requests = plan.withColumn("params", request_params(plan)).repartition(parallelism)
    schema = T.StructType([*requests.schema.fields, *FETCH_FIELDS])
    return requests.mapInPandas(
        lambda frames: _fetch_partitions(frames, transport, attempts, timeout, sleep), schema)


def to_archive_rows(fetched: DataFrame, registry: DataFrame, fetched_at) -> DataFrame:
    """Shape fetch results like the archive: file name, dataset, fetch day, landing time."""
    day = F.lit(str(fetched_at)).cast("date")
    metrics = registry.select("series_code", F.col("metric").alias("_metric"))
    dataset = (F.when(F.col("path") == "/observations/", F.col("_metric"))
               .when(F.col("path") == "/search-series/", F.lit("search"))
               .otherwise(F.lit("catalogue")))
    source = F.concat(F.col("request_name"), F.lit("_"), F.date_format(day, "yyyy-MM-dd"),
                      F.lit(".json"))
    landed = F.current_timestamp().cast("timestamp_ntz")
    with_metric = fetched.join(metrics, "series_code", "left")
    return with_metric.select(
        F.xxhash64("request_name", day, landed, "status", "body").alias("snapshot_id"),
        source.alias("source"), "request_name", dataset.alias("dataset"), "path", "params",
        day.alias("fetched_at"), landed.alias("landed_at"), "status", "attempts", "body",
        "error")
