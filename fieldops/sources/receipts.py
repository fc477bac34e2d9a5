"""Requesting receipt photos from the form server.

Every URL is requested once, in parallel tasks. The transport is a function ``url -> (status, bytes, content_type)``;
the HTTP one sends the token only to the configured host. A failure never stops the job: it becomes a row of the
fetch log with its status and error text.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable
from queue import Empty, SimpleQueue
from threading import Thread

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.schemas import RECEIPT_FETCH_SCHEMA

ANSWER_WITHIN = 20.0  # seconds, for the whole request
IMAGES_AT_ONCE = 16  # held by a task before they go back to Spark

Transport = Callable[[str], tuple[int, bytes | None, str | None]]


def http_receipt_transport(token: str | None = None, host: str | None = None, timeout: float = ANSWER_WITHIN) -> Transport:
    """Plain HTTP requests; no single wait for the server exceeds `timeout` seconds."""
    if token and not host:
        raise ValueError("a token needs the host it may be sent to")

    def fetch(url: str):
        request = urllib.request.Request(url)
        if token and urllib.parse.urlparse(url).hostname == host:
            request.add_unredirected_header("Authorization", f"Token {token}")  # stays here if the host redirects
        try:
            with urllib.request.urlopen(request, timeout=timeout) as r:
                return r.status, r.read(), r.headers.get("Content-Type")
        except urllib.error.HTTPError as err:
            return err.code, None, err.headers.get("Content-Type") if err.headers else None

    return fetch


def answer_in_time(transport: Transport, url: str, seconds: float) -> tuple[int, bytes | None, str | None]:
    """What the transport answers, or a TimeoutError once the whole request has taken `seconds`.

    A server that sends a few bytes at a time never exceeds a limit on single waits, so the request runs in a thread
    of its own that is left behind.
    """
    outcome: SimpleQueue = SimpleQueue()

    def request() -> None:
        try:
            outcome.put((transport(url), None))
        except Exception as exc:
            outcome.put((None, exc))

    Thread(target=request, daemon=True).start()
    try:
        answer, failure = outcome.get(timeout=seconds)
    except Empty:
        raise TimeoutError(f"no complete answer within {seconds:g} seconds") from None
    if failure:
        raise failure
    return answer


def request_receipts(
    urls: DataFrame, first_id: int, transport: Transport | None = None, seconds: float = ANSWER_WITHIN
) -> DataFrame:
    """Request each `url` once; one row per attempt in the layout of the fetch log, ids from `first_id` on.

    Without a transport no request is sent and every attempt has failed.
    """
    from fieldops.session import ship_package

    ship_package(urls.sparkSession)

    def attempt(fetch_id: int, url: str) -> tuple:
        status = kind = content = None
        try:
            if transport is None:
                raise ConnectionError("no connection was given")
            status, content, kind = answer_in_time(transport, url, seconds)
            error = None if status == 200 else f"HTTP {status}"
        except Exception as exc:  # a failed download is reported, not raised
            error = f"{type(exc).__name__}: {exc}"
        now = dt.datetime.now(dt.timezone.utc)
        return fetch_id, url, now, status, kind, (content or b"") if status == 200 else None, error

    def download(batches):
        for batch in batches:
            for at in range(0, len(batch), IMAGES_AT_ONCE):
                part = batch[at : at + IMAGES_AT_ONCE]
                rows = [attempt(*row) for row in zip(part["fetch_id"], part["url"])]
                yield pd.DataFrame(rows, columns=RECEIPT_FETCH_SCHEMA.names).astype({"http_status": "Int32"})

    numbered = urls.select((F.monotonically_increasing_id() + first_id).alias("fetch_id"), "url")
    return numbered.mapInPandas(download, RECEIPT_FETCH_SCHEMA)
