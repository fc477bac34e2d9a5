"""Merging landed submissions into a stored table by id.

The merge rule: a new id is inserted with all its columns and created_at from its first
landing; each later landing replaces only the form's updatable columns (nulls included);
every other column keeps its first value; nothing is deleted.

Here the rule is one commutative aggregation. Every input, the stored table included, is
turned into a *delta*: one row per id carrying

* ``first_landing`` and ``first``: the order and the full row of the earliest version,
* ``last_landing`` and ``last``: the order and the updatable columns of the latest version.

Stored rows take the smallest possible order, so they are always "first" and any landing is
"later". Combining deltas is ``min_by``/``max_by`` per id, which is associative, commutative
and idempotent: batches may be applied in any grouping, replayed after a failure or arrive out
of order, and the table is the same. The aggregation is partial (map-side), so an id landing
millions of times costs one row per task before the shuffle, and no join is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldops.schemas import (
    COLLECTION_SCHEMA,
    COLLECTION_UPDATABLE,
    DELIVERY_SCHEMA,
    DELIVERY_UPDATABLE,
)

STORED_ORDER = -(2**63)  # order of a stored row: before every landing


@dataclass(frozen=True)
class MergeSpec:
    """Columns of one stored table and those a later landing may change."""

    schema: T.StructType
    updatable: tuple[str, ...]
    date_column: str

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


COLLECTION_MERGE = MergeSpec(COLLECTION_SCHEMA, COLLECTION_UPDATABLE, "date_collecte")
DELIVERY_MERGE = MergeSpec(DELIVERY_SCHEMA, DELIVERY_UPDATABLE, "date_livraison")


def _first_struct(spec: MergeSpec, created_at) -> F.Column:
    cols = [F.col(c) if c != "created_at" else created_at.alias("created_at") for c in spec.columns if c != "id"]
    return F.struct(*cols)


def stored_delta(stored: DataFrame, spec: MergeSpec) -> DataFrame:
    """The stored table as a delta whose versions come before every landing."""
    order = F.lit(STORED_ORDER).cast("bigint")
    return stored.select(
        F.col("id"),
        order.alias("first_landing"),
        _first_struct(spec, F.col("created_at")).alias("first"),
        order.alias("last_landing"),
        F.struct(*[F.col(c) for c in spec.updatable]).alias("last"),
    )


def landing_delta(normalised: DataFrame, spec: MergeSpec) -> DataFrame:
    """Per id, the first and the latest version among keyed normalised landings.

    `normalised` carries landing_id, fetched_at and the form-derived columns; landings without
    an id must be removed before.
    """
    rows = normalised.select(
        "id",
        "landing_id",
        _first_struct(spec, F.col("fetched_at")).alias("first"),
        F.struct(*[F.col(c) for c in spec.updatable]).alias("last"),
    )
    return combine(rows.withColumn("first_landing", F.col("landing_id")).withColumn("last_landing", F.col("landing_id")))


def combine(deltas: DataFrame) -> DataFrame:
    """Combine any number of deltas into one row per id."""
    return deltas.groupBy("id").agg(
        F.min("first_landing").alias("first_landing"),
        F.min_by("first", "first_landing").alias("first"),
        F.max("last_landing").alias("last_landing"),
        F.max_by("last", "last_landing").alias("last"),
    )


def materialise(delta: DataFrame, spec: MergeSpec) -> DataFrame:
    """The stored-table rows of a combined delta, in the table's column order."""
    cols = []
    for field in spec.schema.fields:
        name = field.name
        if name == "id":
            col = F.col("id")
        elif name in spec.updatable:
            col = F.col(f"last.{name}")
        else:
            col = F.col(f"first.{name}")
        cols.append(col.cast(field.dataType).alias(name))
    return delta.select(*cols)


def merge(stored: DataFrame, normalised: DataFrame, spec: MergeSpec) -> DataFrame:
    """The stored table after applying keyed normalised landings in landing_id order."""
    keyed = normalised.where(F.col("id").isNotNull())
    deltas = stored_delta(stored, spec).unionByName(
        keyed.select(
            "id",
            F.col("landing_id").alias("first_landing"),
            _first_struct(spec, F.col("fetched_at")).alias("first"),
            F.col("landing_id").alias("last_landing"),
            F.struct(*[F.col(c) for c in spec.updatable]).alias("last"),
        )
    )
    return materialise(combine(deltas), spec)
