"""Fetch a DataFrame of URLs in parallel on the executors."""

from __future__ import annotations

import http.client
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, pmod, regexp_extract, when

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Returns the status code and response body for a URL, or raises if there is no response.
Fetcher = Callable[[str], tuple[int, str]]

FETCH_TASKS_KEY = "spark.yearbook.fetch.tasks"
TASKS_PER_HOST_KEY = "spark.yearbook.fetch.tasksPerHost"
_DEFAULT_TASKS_PER_HOST = 2

_RESPONSE_SCHEMA = "fetched_at timestamp, status int, body string, error string"
_RESPONSE_ARROW_TYPES = {
    "fetched_at": pa.timestamp("us", "UTC"),
    "status": pa.int32(),
    "body": pa.string(),
    "error": pa.string(),
}
_RETRYABLE_STATUS_CODES = (429, 500, 502, 503, 504)
_URL_SAFE_CHARS = "%/:=&?~#+!$,;'@()*[]"


@dataclass(frozen=True)
class UrlFetcher:
    """A `Fetcher` that retries transient failures with exponential backoff.

    URLs come from untrusted pages, so only the listed ``schemes`` are allowed.
    """

    headers: Mapping[str, str] = field(
        default_factory=lambda: {"User-Agent": "yearbook"}
    )
    timeout_seconds: float = 30.0
    attempts: int = 3
    pause_seconds: float = 1.0
    schemes: tuple[str, ...] = ("http", "https")

    def __call__(self, url: str) -> tuple[int, str]:
        scheme = url.partition(":")[0].lower()
        if scheme not in self.schemes:
            raise ValueError(
                f"the address starts with none of {', '.join(self.schemes)}"
            )
        for attempt in range(self.attempts - 1):
            try:
                status, body = self._request(url)
                if status not in _RETRYABLE_STATUS_CODES:
                    return status, body
            except (OSError, http.client.HTTPException):
                pass
            time.sleep(self.pause_seconds * 2**attempt)
        return self._request(url)

    def _request(self, url: str) -> tuple[int, str]:
        encoded_url = urllib.parse.quote(url, safe=_URL_SAFE_CHARS)
        request = urllib.request.Request(encoded_url, headers=dict(self.headers))
        try:
            response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as error_response:
            response = error_response
        with response:
            status = response.status or 200
            body = response.read()
        try:
            return status, body.decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )
        except LookupError:
            return status, body.decode("utf-8", "replace")


def fetch_all(
    urls_df: DataFrame, fetcher: Fetcher, max_connections: int = 4
) -> DataFrame:
    """Fetch each row's ``url`` and add ``fetched_at``, ``status``, ``body`` and ``error`` columns.

    An exception is recorded in ``error`` and affects only that row. Each task makes up to
    ``max_connections`` concurrent requests, and at most ``spark.yearbook.fetch.tasksPerHost`` tasks
    fetch from one host, regardless of cluster size. Every action on the result repeats the
    requests, so write it once.
    """

    def fetch_one(url: str) -> tuple[datetime, int | None, str | None, str | None]:
        try:
            status, body = fetcher(url)
        except Exception as exc:
            return datetime.now(UTC), None, None, f"{type(exc).__name__}: {exc}"
        return datetime.now(UTC), status, body, None

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = 8 * max_connections
        with ThreadPoolExecutor(max_connections) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, chunk_size):
                    chunk = batch.slice(start, chunk_size)
                    responses = pool.map(fetch_one, chunk["url"].to_pylist())
                    for (name, data_type), values in zip(
                        _RESPONSE_ARROW_TYPES.items(), zip(*responses)
                    ):
                        chunk = chunk.append_column(name, pa.array(values, data_type))
                    yield chunk

    spark = urls_df.sparkSession
    num_tasks = spark.conf.get(
        FETCH_TASKS_KEY, str(spark.sparkContext.defaultParallelism)
    )
    tasks_per_host = spark.conf.get(TASKS_PER_HOST_KEY, str(_DEFAULT_TASKS_PER_HOST))
    host = lower(regexp_extract("url", r"^[^:/?#]+://(?:[^/?#]*@)?([^:/?#]*)", 1))
    salt = when(host == "", F.hash("url")).otherwise(
        pmod(F.hash("url"), lit(int(tasks_per_host)))
    )
    partitioned_df = urls_df.repartition(int(num_tasks), host, salt)
    return partitioned_df.mapInArrow(
        fetch_batches, f"{urls_df.schema.toDDL()}, {_RESPONSE_SCHEMA}"
    )
