"""Centroid clustering of 64-component vectors by exact whole-number arithmetic on bit planes.

Components are turned into whole numbers. Plane i of a vector holds bit i of all its 64 components in one machine
word, so the dot product of two vectors is a weighted sum of the bits that their planes have in common. Every
distance, sum and mean is exact, and the result doesn't depend on how Spark splits the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.session import ship_package, stored

WIDTH = 64
LARGEST = 1 << 27  # squared distances between components up to this fit into 64 bits


def pack(values: np.ndarray, bits: int) -> np.ndarray:
    """Bit planes `(n, bits)` of whole numbers `(n, 64)` in two's complement, lowest bit first."""
    planes = (values[:, None, :] >> np.arange(bits)[:, None]) & 1
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def plane_weights(bits: int) -> np.ndarray:
    weights = 1 << np.arange(bits, dtype=np.int64)
    weights[-1] *= -1  # the sign bit
    return weights


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products `(n, k)` of packed vectors `(n, bits)` with packed vectors `(k, bits)`."""
    weights = plane_weights(left.shape[1])
    total = np.zeros((len(left), len(right)), np.int64)
    for i, left_weight in enumerate(weights):
        for j, right_weight in enumerate(weights):
            common = np.bitwise_count(left[:, i, None] & right[None, :, j])
            total += common * (left_weight * right_weight)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each packed vector (ties: the first) and the squared distance to it."""
    centres = pack(centroids, planes.shape[1])
    squares = (centroids**2).sum(axis=1)
    partial = squares - 2 * dot_products(planes, centres)  # the vector's own square changes no order
    chosen = partial.argmin(axis=1)
    weights, own = plane_weights(planes.shape[1]), np.zeros(len(planes), np.int64)
    for i, weight in enumerate(weights):
        own += (np.bitwise_count(planes[:, i, None] & planes) * (weights * weight)).sum(axis=1)
    return chosen, partial[np.arange(len(planes)), chosen] + own


def component_sums(planes: np.ndarray) -> np.ndarray:
    """The 64 sums over packed vectors: how often each bit is set, times its weight."""
    bits = np.unpackbits(planes.view(np.uint8).reshape(*planes.shape, 8), axis=2, bitorder="little")
    return plane_weights(planes.shape[1]) @ bits.sum(axis=0, dtype=np.int64)


def cluster(
    vectors: DataFrame,
    k: int = 8,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 3,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """One row per usable vector: id, `cluster`, squared `distance` to its centroid, and `centroid`.

    Usable are vectors of exactly 64 components, none of them null, NaN, infinite or, times `scale`, over 2^27 in
    size; other rows are left out. A component x becomes floor(scale * x). The first centroids are the `k` vectors
    whose `<seed>:<id>` has the smallest SHA-256 (rows without an id come last; fewer vectors give fewer centroids).
    Each of `rounds` rounds assigns all vectors to the nearest centroid, ties to the smaller number, and moves every
    centroid that has vectors to the floor of their mean; then vectors are assigned once more. Repeated rows count
    each; an empty table gives an empty result. Other columns are ignored.

    Vectors are packed once and read again each round. A task returns one row per cluster, so only `k` sums reach
    the driver.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    scaled = F.transform(vector_column, lambda x: x.cast("double") * scale)
    rows = vectors.select(F.col(id_column).alias("id"), scaled.alias("scaled"))
    rows = rows.where((F.size("scaled") == WIDTH) & F.forall("scaled", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False))))
    rows = rows.select("id", F.transform("scaled", lambda x: F.floor(x).cast("bigint")).alias("numbers"))
    first = rows.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last(), "numbers").limit(k)
    centroids = np.array([row.numbers for row in first.collect()], np.int64).reshape(-1, WIDTH)
    largest = rows.agg(F.max(F.greatest(F.array_max("numbers"), -F.array_min("numbers")))).first()[0] or 0
    bits = int(largest).bit_length() + 1

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("numbers").flatten().to_numpy().reshape(-1, WIDTH)
            planes = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * bits), len(numbers), [None, pa.py_buffer(pack(numbers, bits).tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column("id"), planes.cast(pa.binary())], ["id", "planes"])

    id_type = rows.schema["id"].dataType.simpleString()
    planes = stored(rows.mapInArrow(packed, f"id {id_type}, planes binary"), "clustering")

    def unpacked(batch: pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(b"".join(batch.column("planes").to_pylist()), "<u8").reshape(-1, bits)

    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(planes, centroids, unpacked)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, distance = nearest(unpacked(batch), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(chosen, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    found = planes.mapInArrow(assigned, f"id {id_type}, cluster int, distance bigint")
    centres = ",".join(f"array({','.join(f'{x}L' for x in centroid)})" for centroid in centroids.tolist())
    centroid = F.expr(f"get(array({centres}), cluster)") if len(centroids) else F.lit(None).cast("array<bigint>")
    return found.select(F.col("id").alias(id_column), "cluster", "distance", centroid.alias("centroid"))


def moved(planes: DataFrame, centroids: np.ndarray, unpacked) -> np.ndarray:
    """The centroids after one round: each the floor of the mean of its vectors, or unchanged without any."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), WIDTH), np.int64)
        for batch in batches:
            packed = unpacked(batch)
            chosen, _ = nearest(packed, centroids)
            for number in np.unique(chosen):
                own = packed[chosen == number]
                counts[number] += len(own)
                totals[number] += component_sums(own)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(range(len(centroids)), pa.int32()), "n": counts, "sums": totals.tolist()})

    partial = planes.mapInArrow(sums, "cluster int, n bigint, sums array<bigint>").where("n > 0")
    totals = partial.select("cluster", "n", F.posexplode("sums").alias("component", "sum"))
    new = centroids.copy()
    for row in totals.groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum")).collect():
        new[row.cluster, row.component] = row.sum // row.n
    return new
