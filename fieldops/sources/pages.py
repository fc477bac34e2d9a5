"""Page documents of a form feed, read entry by entry.

A page is one JSON object ``{"results": [submission, ...], "next": url-or-null}``. A page that was cut off, or an entry
that is no submission, costs only itself and comes out as a row that says what is wrong with it. Python reads the
documents, because Spark's own JSON functions rewrite numbers (`1.10` becomes `1.1`) and drop pages that repeat a key.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.session import ship_package

ENTRIES = "array<struct<page_pos: int, payload: map<string, string>, problem: string, content: string>>"
UNREADABLE = "page is not one complete JSON object"
NO_LIST = "results are not a list"
NO_OBJECT = "entry is not an object"


class Number(str):
    """A JSON number as it was sent."""


def no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def json_text(value) -> str:
    """The compact JSON text of a parsed value, numbers as sent."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json_text(key)}:{json_text(item)}" for key, item in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def answer(value) -> str | None:
    """An answer as the payload keeps it: texts as they are, null as null, anything else as its JSON text."""
    text = value if value is None or type(value) is str else json_text(value)
    return text and text.encode("utf-8", "replace").decode("utf-8")  # half a surrogate pair is no text


def page_entries(body: str | None) -> list[tuple[int | None, dict | None, str | None, str | None]]:
    """`(page_pos, payload, problem, content)` per entry of a page; `content` is what could not be used.

    An unreadable page gives one row without a position. Of a repeated key the last answer counts. A page without
    results gives nothing.
    """
    try:
        page = json.loads(body or "", parse_int=Number, parse_float=Number, parse_constant=no_constant)
    except (ValueError, RecursionError):
        page = None
    if not isinstance(page, dict):
        return [(None, None, UNREADABLE, body)]
    results = page.get("results")
    if results is None:
        return []
    if not isinstance(results, list):
        return [(None, None, NO_LIST, body)]
    return [
        (at, {answer(key): answer(value) for key, value in entry.items()}, None, None)
        if isinstance(entry, dict)
        else (at, None, NO_OBJECT, answer(json_text(entry)))
        for at, entry in enumerate(results)
    ]


def page_submissions(pages: DataFrame, body: str = "body") -> DataFrame:
    """The other columns of `pages` with `page_pos`, `payload`, `problem` and `content`: one row per entry.

    Submissions have a payload and no problem. Rows with a problem keep the text that could not be used.
    """
    ship_package(pages.sparkSession)
    entries = F.udf(lambda text: page_entries(text), ENTRIES)(F.col(body))
    return pages.select(*[c for c in pages.columns if c != body], F.inline(entries))


def scan_submission_pages(spark: SparkSession, path: str) -> DataFrame:
    """`page_submissions` of all files under `path`, each one page document; `page_file` is the file's path.

    Spark skips empty files, so they give no row.
    """
    files = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(path)
    return page_submissions(files.select(F.col("_metadata.file_path").alias("page_file"), F.col("value").alias("body")))
