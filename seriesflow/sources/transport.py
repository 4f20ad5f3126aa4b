"""Ways to obtain API responses for planned requests.

``HttpTransport`` calls the weather API from the executors. Requests are hash
partitioned by station and sorted by date, so each station's days are called in order
by one task, which stops calling that station after its first failed response (the
remaining days stay missing and are retried by a later run). Each answer is noted in the
run's journal, so a task that Spark repeats asks only for what it has no answer to. The API
key is read from an environment variable on the executor and never enters a column or a file.

``LandedTransport`` answers from responses that were already landed, which lets a run
be replayed or tested without the network.
"""

from __future__ import annotations

import datetime as dt
import os
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.operators.payloads import latest_payload_per_day
from seriesflow.sources.journal import AnswerJournal

RESPONSE_SCHEMA = "station_id long, request_date date, status int, body string, fetched_at timestamp"

# Base URL of the timeline endpoint of the weather API the collector calls.
DEFAULT_BASE_URL = "https://weather.visualcrossing.com/VisualCrossingWebServices/rest/services/timeline/"

# Status recorded when the call itself failed (no HTTP answer, e.g. a timeout).
TRANSPORT_ERROR_STATUS = 599


def _urllib_get(url: str, timeout: float) -> tuple[int, str]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError) as err:
        return TRANSPORT_ERROR_STATUS, f"transport error: {err}"


class HttpTransport:
    """Calls the API once per request from the executors, halting a station after a failure."""

    def __init__(
        self,
        base_url: str = DEFAULT_BASE_URL,
        key_env: str = "VC_API_KEY",
        timeout: float = 60.0,
        partitions: int | None = None,
        getter: Callable[[str, float], tuple[int, str]] | None = None,
    ):
        self.base_url = base_url
        self.key_env = key_env
        self.timeout = timeout
        self.partitions = partitions
        self.getter = getter or _urllib_get

    def fetch(self, requests: DataFrame, journal: str | None = None) -> DataFrame:
        """Answers to the requests. ``journal`` is a folder of the run's own for answers so far."""
        base_url, key_env, timeout, getter = self.base_url, self.key_env, self.timeout, self.getter

        def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            key = os.environ.get(key_env)
            if not key:
                raise ValueError(f"{key_env} is not defined")
            answers = AnswerJournal(journal) if journal else None
            halted: set[int] = set()
            for batch in batches:
                out = []
                for row in batch.itertuples(index=False):
                    if row.station_id in halted:
                        continue
                    name = f"{row.station_id}-{row.request_date}"
                    known = answers.get(name) if answers else None
                    if known is None:
                        query = urllib.parse.urlencode({"key": key, "include": row.include, "elements": row.elements})
                        status, body = getter(urllib.parse.urljoin(base_url, row.path) + "?" + query, timeout)
                        known = status, body, dt.datetime.now(dt.timezone.utc)
                        if answers:
                            answers.put(name, *known)
                    status, body, fetched_at = known
                    out.append((row.station_id, row.request_date, status, body, fetched_at))
                    if status != 200:
                        halted.add(row.station_id)
                yield pd.DataFrame(out, columns=["station_id", "request_date", "status", "body", "fetched_at"])

        n = self.partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ordered = (
            requests.select("station_id", "request_date", "path", "include", "elements")
            .repartition(n, "station_id")
            .sortWithinPartitions("station_id", "request_date")
        )
        return ordered.mapInPandas(call, RESPONSE_SCHEMA)


class LandedTransport:
    """Answers each request with the latest landed response of that station and day.

    Requests without a landed response get NULL status, body and fetch time.
    """

    def __init__(self, payloads: DataFrame):
        self.payloads = payloads

    def fetch(self, requests: DataFrame, journal: str | None = None) -> DataFrame:
        keys = requests.select("station_id", "request_date")
        landed = latest_payload_per_day(self.payloads.join(keys, ["station_id", "request_date"], "left_semi"))
        return keys.join(landed, ["station_id", "request_date"], "left").select(
            "station_id", "request_date", F.col("status").cast("int"), "body", "fetched_at"
        )
