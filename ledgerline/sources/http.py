"""HTTP extraction as a distributed job.

Request rows are spread over tasks and fetched in executor-side Python
workers (Arrow batches in and out).  The fetcher is injected, so jobs run
against a real client or a recorded replay alike.  Spark may rerun a task,
so fetchers must be safe to repeat (GET only); persist or write the result
before using it twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A fetcher gets the request row and the attempt number (from 1) and returns (HTTP status, body).
Fetcher = Callable[[dict, int], tuple[int, str | None]]

RESULT_FIELDS = [T.StructField("status", T.IntegerType()), T.StructField("attempts", T.IntegerType()),
                 T.StructField("body", T.StringType()), T.StructField("error", T.StringType())]


def retryable(status: int | None) -> bool:
    """4xx answers are final except 429 (too many requests); other failures are retried."""
    if status is None:
        return True
    if 200 <= status < 300:
        return False
    return not (400 <= status < 500 and status != 429)


def fetch_with_retry(row: dict, fetch: Fetcher, max_attempts: int = 3, backoff: Sequence[float] = (1.0, 2.0),
                     sleep: Callable[[float], None] = time.sleep) -> tuple[int | None, int, str | None, str | None]:
    """Fetch one request; wait ``backoff[i]`` seconds before retry ``i + 1``."""
    status = body = error = None
    attempt = 0
    while attempt < max_attempts:
        attempt += 1
        try:
            status, body = fetch(row, attempt)
            error = None
        except Exception as exc:  # a failed connection is retried like a 5xx
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        if not retryable(status) or attempt == max_attempts:
            break
        sleep(backoff[min(attempt - 1, len(backoff) - 1)])
    if status is not None and not (200 <= status < 300) and error is None:
        error = f"HTTP {status}"
    return status, attempt, body if status is not None and 200 <= status < 300 else None, error


def http_fetch(requests: DataFrame, fetch: Fetcher, max_attempts: int = 3, backoff: Sequence[float] = (1.0, 2.0),
               partitions: int | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """One GET per request row with retries; adds ``status``, ``attempts``, ``body``, ``error``.

    ``partitions`` bounds the number of concurrent fetching tasks.
    """
    keep = list(keep or requests.columns)
    schema = T.StructType([requests.schema[c] for c in keep] + RESULT_FIELDS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                status, attempts, body, error = fetch_with_retry(row, fetch, max_attempts, backoff)
                out.append({**{c: row[c] for c in keep}, "status": status, "attempts": attempts, "body": body,
                            "error": error})
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    src = requests.repartition(partitions) if partitions else requests
    return src.mapInPandas(run, schema)


def http_enrich(df: DataFrame, url: F.Column, schema: T.DataType, fetch: Fetcher, name: str = "reading",
                **fetch_options) -> DataFrame:
    """Fetch one response per distinct URL built from each row, parse it, and join it back."""
    urls = df.select(url.alias("_url")).distinct()
    fetched = http_fetch(urls, fetch, keep=["_url"], **fetch_options)
    parsed = fetched.select("_url", F.from_json("body", schema).alias(name))
    return df.withColumn("_url", url).join(parsed, "_url", "left").drop("_url")
