"""Distributed report requests with retries and pacing.

Requests (one row per key and report) are spread over ``partitions`` tasks, which bounds
how many requests run at once. Each task calls the caller's ``fetcher`` for its rows in
turn, pausing a random fraction of ``max_pause`` seconds after each request, and retries
a failing request with growing waits. ``fetch_reports`` fails as a whole if a request
exhausts its attempts, rather than landing a partial run.

``resume_fetch`` stores answers batch by batch as the fetch goes on. Whatever ends it, the
next attempt sends only the requests that have no stored answer yet.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkiln.registry import VIDEO_REPORTS
from feedkiln.session import stored
from feedkiln.sources.warehouse import read_or_empty

FETCHED = ("video_id string, report string, start_date string, end_date string, "
           "payload string, attempts int, fetched_at timestamp")

REQUEST = ["video_id", "report", "start_date", "end_date"]

# Attempts per request and the waits between them, in seconds.
ATTEMPTS = 3
WAITS = (2.0, 4.0)
MAX_PAUSE = 1.0

#: About this many answers are stored at a time; a fetch that breaks off loses no more.
BATCH_REQUESTS = 10_000


def with_retries(call: Callable[[], str], attempts: int = ATTEMPTS,
                 waits: Sequence[float] = WAITS,
                 sleep: Callable[[float], None] = time.sleep) -> tuple[str, int]:
    """Run ``call`` up to ``attempts`` times, waiting ``waits[i]`` after failure i+1."""
    for attempt in range(1, attempts + 1):
        try:
            return call(), attempt
        except Exception:
            if attempt == attempts:
                raise
            sleep(waits[min(attempt - 1, len(waits) - 1)])
    raise RuntimeError("unreachable")


def report_requests(seeds: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """One request per report and distinct ``youtube_id`` of the seed list, for the days from
    ``start_date`` to ``end_date`` (YYYY-MM-DD)."""
    return seeds.select(F.col("youtube_id").alias("video_id")).distinct().select(
        "video_id", F.explode(F.array(*map(F.lit, VIDEO_REPORTS))).alias("report"),
        F.lit(start_date).alias("start_date"), F.lit(end_date).alias("end_date"))


def fetch_reports(requests: DataFrame, fetcher: Callable[[dict], str], partitions: int,
                  attempts: int = ATTEMPTS, waits: Sequence[float] = WAITS,
                  max_pause: float = MAX_PAUSE, keep_failures: bool = False) -> DataFrame:
    """One response per request row: ``fetcher(row)`` returns the payload text.

    ``requests`` needs video_id, report, start_date and end_date; any further columns
    are passed to the fetcher as context. With ``keep_failures`` a request that exhausts its
    attempts gives a row with a null payload and the others go on.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                try:
                    payload, tries = with_retries(lambda row=row: fetcher(row), attempts, waits)
                except Exception:
                    if not keep_failures:
                        raise
                    payload, tries = None, attempts
                out.append([*(row[c] for c in REQUEST), payload, tries,
                            dt.datetime.now(dt.UTC).replace(tzinfo=None)])
                if max_pause > 0:
                    time.sleep(random.uniform(0, max_pause))
            yield pd.DataFrame(out, columns=[*REQUEST, "payload", "attempts", "fetched_at"])

    return requests.repartition(partitions).mapInPandas(run, FETCHED)


def stored_outcomes(spark: SparkSession, store: str) -> DataFrame:
    """What became of every request sent so far, with the number of its fetch ``attempt``;
    the payload of a failed one is null."""
    return read_or_empty(spark, store, f"{FETCHED}, attempt int, batch int")


def resume_fetch(requests: DataFrame, fetcher: Callable[[dict], str], store: str, partitions: int,
                 batch_requests: int = BATCH_REQUESTS, **retries) -> DataFrame:
    """Send the requests that ``store`` has no answer for; return all with their answers.

    Requests are sent and stored in batches of about ``batch_requests``. The result has the
    request's columns, ``payload`` and the ``attempt`` that stored it, both null while
    unanswered. ``retries`` are passed to ``fetch_reports``. If a task is lost, the requests
    of its batch are sent again.
    """
    spark = requests.sparkSession
    wanted = requests.dropDuplicates(REQUEST)
    outcomes = stored_outcomes(spark, store)
    attempt = (outcomes.agg(F.max("attempt")).first()[0] or 0) + 1
    answered = outcomes.where("payload is not null").select(*REQUEST)
    # Stored, as the answers of this attempt would otherwise change what is still open.
    open_requests = stored(wanted.join(answered, REQUEST, "left_anti"), "open-requests")
    batches = -(-open_requests.count() // batch_requests)
    for batch in range(batches):
        own = open_requests.where(F.pmod(F.xxhash64(*REQUEST), F.lit(batches)) == batch)
        (fetch_reports(own, fetcher, partitions, keep_failures=True, **retries)
         .write.mode("append").parquet(os.path.join(store, f"attempt={attempt}", f"batch={batch}")))
    answers = stored_outcomes(spark, store).where("payload is not null").select(*REQUEST, "payload", "attempt")
    return wanted.select(*REQUEST).join(answers, REQUEST, "left")


def fetch_progress(requests: DataFrame, store: str) -> DataFrame:
    """Per attempt: requests sent, calls made for them, answers stored, and whether every one
    of ``requests`` was answered by its end."""
    spark = requests.sparkSession
    total = requests.select(*REQUEST).distinct().count()
    so_far = Window.orderBy("attempt").rowsBetween(Window.unboundedPreceding, 0)
    # One row per attempt, so one task may order them.
    return (stored_outcomes(spark, store).groupBy("attempt").agg(
        F.count("*").alias("n_requests"), F.sum("attempts").alias("n_calls"), F.count("payload").alias("n_answers"))
        .withColumn("complete", F.sum("n_answers").over(so_far) >= total))
