"""Delivery of last-watched updates to a REST endpoint, and its summary.

Each user's update is one JSON POST with bearer authorization and a timeout,
sent from the executors with ``mapInPandas``; the number of partitions
bounds how many requests run at once. A failed request marks the user failed
and the run goes on; it is not retried. Delivery is a side effect: task
retries or a second action send again, so callers store the outcomes once
and summarise the stored copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOME_SCHEMA = "user_id string, ok boolean, error string"

# transport(url, body, headers, timeout) raises on failure.
Transport = Callable[[str, str, dict, float], None]


def dry_run_transport(url, body, headers, timeout) -> None:
    """Send nothing; every update succeeds."""
    return None


def http_transport(url, body, headers, timeout) -> None:
    """POST ``body`` to ``url``; any HTTP error status or network error raises."""
    import urllib.request

    request = urllib.request.Request(url, data=body.encode("utf-8"), headers=headers, method="POST")
    with urllib.request.urlopen(request, timeout=timeout) as response:
        if response.status >= 400:
            raise RuntimeError(f"HTTP {response.status}")


def post_last_watched(
    payloads: DataFrame,
    endpoint: str | None = None,
    token: str | None = None,
    transport: Transport | None = None,
    timeout: float = 5.0,
    partitions: int | None = None,
) -> DataFrame:
    """Send one update per ``(user_id, payload)`` row; returns ``user_id, ok, error``.

    With no endpoint and no transport this is a dry run: nothing leaves the
    cluster and every send succeeds.
    """
    if transport is None:
        transport = dry_run_transport if endpoint is None else http_transport
    headers = {"Content-Type": "application/json"}
    if token:
        headers["Authorization"] = f"Bearer {token}"
    url = endpoint or ""

    def send_all(batches):
        import pandas as pd

        for pdf in batches:
            ok, errors = [], []
            for body in pdf["payload"]:
                try:
                    transport(url, body, headers, timeout)
                    ok.append(True)
                    errors.append(None)
                except Exception as exc:  # a failed send is recorded, never fatal
                    ok.append(False)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"user_id": pdf["user_id"], "ok": ok, "error": errors})

    source = payloads.select("user_id", "payload")
    if partitions:
        source = source.repartition(partitions)
    return source.mapInPandas(send_all, OUTCOME_SCHEMA)


def sync_summary(outcomes: DataFrame) -> DataFrame:
    """Users processed, successful sends and failed sends (one row, zeros when empty)."""
    return outcomes.agg(
        F.count(F.lit(1)).alias("users_processed"),
        F.count_if(F.col("ok")).alias("successes"),
        F.count_if(~F.col("ok")).alias("failures"),
    )
