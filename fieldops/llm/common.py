"""Helpers shared by the text operators: per-text functions, stored intermediates, span digests."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.session import ship_package

ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def per_text(function: Callable[[bytes], tuple], **fields: str) -> Callable[[Column], Column]:
    """A column function computing a struct of `fields` (name = SQL type) from each text.

    `function` gets the whole text as UTF-8 bytes, `b""` for null. Texts travel in Arrow batches
    that Spark bounds by bytes, so long texts do not add up in a worker.
    """
    ship_package(SparkSession.active())
    struct = pa.struct([(name, ARROW_TYPES[kind]) for name, kind in fields.items()])

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(text.as_py() or b"") for text in texts], type=struct)

    apply.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    ddl = ",".join(f"{name}:{kind}" for name, kind in fields.items())
    udf = F.arrow_udf(apply, f"struct<{ddl}>").asNondeterministic()  # evaluated once per row, never duplicated
    return lambda text: udf(text.cast("binary"))


_ready: dict[str, object] = {}


def _once(key: str, shared: Broadcast, build: Callable, keep: int) -> object:
    if key not in _ready:
        while len(_ready) >= keep:  # workers outlive jobs: keep the latest few
            _ready.pop(next(iter(_ready)))
        _ready[key] = build(shared.value)
    return _ready[key]


def once_per_worker(shared: Broadcast, build: Callable, keep: int = 4) -> Callable[[], object]:
    """A function for tasks that returns `build(shared.value)`, built once in each worker process.

    A worker holds the latest `keep` such values, which must be at least as many as one job takes turns with.
    """
    key = uuid.uuid4().hex
    return lambda: _once(key, shared, build, keep)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, extended until no column of `df` has it (column names ignore case)."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def pick_rows(docs: DataFrame, chosen: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The rows of `docs` whose id and `xxhash64` of the text are in `chosen(id, text_hash, ...)`, once each.

    `chosen` holds a pair once. Its further columns are added and replace columns of `docs` of that name.
    """
    extra = [c for c in chosen.columns if c not in (id_column, "text_hash")]
    docs = docs.drop(*extra)
    row, text = free_name(docs, "row_hash"), free_name(docs, "text_hash")
    docs = docs.withColumn(text, F.xxhash64(text_column)).withColumn(row, F.xxhash64(id_column, text))
    # A hash of id and text is never null, so rows without an id join as well, by plain equality.
    chosen = chosen.select(F.xxhash64(id_column, "text_hash").alias(row), F.col("text_hash").alias(text), *extra)
    return docs.join(chosen, [row, text]).dropDuplicates([row, text]).drop(row, text)


def join_spans(spans: list[tuple[int, int, int, str]]) -> str:
    """Spans `(start, order of kind, end, kind)` as `kind:start:end`, by start and kind."""
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
