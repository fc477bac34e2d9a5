"""A paged form feed as a Spark data source.

Each feed URL is one input partition, read by an executor that follows the ``next`` links
page after page (a single feed's cursor is serial by nature; feeds run in parallel). The
transport is pluggable: ``http`` sends ``Authorization: Token <token>`` only to the
configured host and fails on any HTTP error, ``file`` reads landed page documents (a path or
a ``file://`` URL per page). An optional ``limit`` is checked between pages.

Usage::

    spark.dataSource.register(PagedFeedDataSource)
    df = (spark.read.format("paged_feed")
          .option("urls", "https://host/api/v2/assets/A/data/?format=json")
          .option("token", token).option("host", "host").load())
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FEED_SCHEMA = "feed STRING, page INT, page_pos INT, payload MAP<STRING, STRING>"


def _text(value):
    """Submission values as text: strings stay, numbers and nested values become JSON text."""
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


class FeedError(RuntimeError):
    pass


def http_transport(token: str | None, host: str | None, timeout: float = 30.0):
    if not token:
        raise FeedError("missing feed token")
    if not host:
        raise FeedError("a token needs the host it may be sent to")

    def fetch(url: str) -> dict:
        parsed = urllib.parse.urlparse(url)
        if parsed.hostname != host:
            raise FeedError(f"refusing to send credentials to {parsed.hostname}")
        request = urllib.request.Request(url)
        request.add_unredirected_header("Authorization", f"Token {token}")  # stays here if the host redirects
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return json.loads(response.read().decode("utf-8"))

    return fetch


def file_transport():
    def fetch(url: str) -> dict:
        path = urllib.parse.urlparse(url).path if url.startswith("file:") else url
        with open(path, encoding="utf-8") as f:
            return json.load(f)

    return fetch


class FeedPartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.urls = [u.strip() for u in options.get("urls", "").split(",") if u.strip()]
        self.transport = options.get("transport", "http")
        self.token = options.get("token")
        self.host = options.get("host")
        self.limit = int(options["limit"]) if options.get("limit") else None
        self.timeout = float(options.get("timeout", "30"))

    def partitions(self):
        return [FeedPartition(u) for u in self.urls]

    def read(self, partition):
        if self.transport == "file":
            fetch = file_transport()
        else:
            fetch = http_transport(self.token, self.host, self.timeout)
        url, page, rows = partition.url, 0, 0
        while url and (self.limit is None or rows < self.limit):
            document = fetch(url)
            for pos, submission in enumerate(document.get("results") or []):
                payload = {str(k): _text(v) for k, v in (submission or {}).items()}
                yield (partition.url, page, pos, payload)
                rows += 1
            url = document.get("next")
            page += 1


class PagedFeedDataSource(DataSource):
    """Format ``paged_feed``: options ``urls`` (comma-separated), ``transport``, ``token``,
    ``host``, ``limit``, ``timeout``."""

    @classmethod
    def name(cls):
        return "paged_feed"

    def schema(self):
        return FEED_SCHEMA

    def reader(self, schema):
        return PagedFeedReader(self.options)


def read_paged_feed(spark, urls: list[str], transport: str = "http", token: str | None = None,
                    host: str | None = None, limit: int | None = None):
    """Submissions of every feed in `urls`, one partition per feed."""
    from fieldops.session import ship_package

    ship_package(spark)
    spark.dataSource.register(PagedFeedDataSource)
    reader = spark.read.format("paged_feed").option("urls", ",".join(urls)).option("transport", transport)
    if token:
        reader = reader.option("token", token)
    if host:
        reader = reader.option("host", host)
    if limit is not None:
        reader = reader.option("limit", str(limit))
    return reader.load()
