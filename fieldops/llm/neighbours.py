"""Nearest vectors by cosine: shifted Hilbert orderings give first neighbours, bounds on blocks finish the search.

Vectors are projected and ordered along several shifted Hilbert curves. Within each ordering a query is
compared with the windows around it, which yields a score its true neighbours must reach. The
vectors, packed into blocks in curve order, are then searched wherever a block's centre and radius allow such
a score. Clustered vectors rule out most blocks; vectors without structure rule out none, and the
result is right for both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldops.session import ship_package, stored

AXES, BITS = 9, 7  # a curve key has 63 bits
WINDOW = 512  # rows compared at once along a curve; a query sees its own window and both next to it
BLOCK = 2048  # vectors in a block of the final search
SLACK = 1e-9  # more than rounding can change a cosine


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Positions on the Hilbert curve of points with `AXES` whole coordinates of `BITS` bits (Skilling, 2004)."""
    x = points.astype(np.int64).T.copy()
    for bit in (1 << b for b in range(BITS - 1, 0, -1)):
        for axis in range(AXES):
            high = (x[axis] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[axis]) & (bit - 1))
            x[0] ^= np.where(high, bit - 1, swap)
            x[axis] ^= swap
    for axis in range(1, AXES):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for bit in (1 << b for b in range(BITS - 1, 0, -1)):
        flip ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(BITS - 1, -1, -1):
        for axis in range(AXES):
            key = key << 1 | x[axis] >> b & 1
    return key


def curve_keys(vectors: np.ndarray, curves: int) -> np.ndarray:
    """A key per vector and curve; each curve has its own random projection and shift."""
    unit, size = normalise(vectors), vectors.shape[1]
    keys = []
    for curve in range(curves):
        random = np.random.default_rng(curve)
        projected = unit @ random.standard_normal((size, AXES)) + random.uniform(-0.5, 0.5, AXES)
        keys.append(hilbert_keys(np.clip((projected + 3.5) / 7 * (1 << BITS), 0, (1 << BITS) - 1)))
    return np.array(keys).T


def normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def nearest(
    vectors: DataFrame, every: int = 50, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding", curves: int = 3
) -> DataFrame:
    """The `k` nearest other vectors of each query: `query_id`, `rank` from 1, id and `score`.

    Queries are the rows whose id is divisible by `every`. The score is the cosine in double precision; ties go
    to the smaller id. With fewer than `k` candidates all are returned. Left out are rows with a null id and vectors
    that are null, zero, of another length than most, or hold null or non-finite components. Rows that
    repeat an id are candidates of their own for other ids; as a query an id is searched once, by its least vector.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    value = F.col(vector_column).cast("array<double>")
    good = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.where(good & F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v"))
    size = rows.agg(F.mode(F.size("v"), True)).first()[0] or 1
    rows = rows.where(F.size("v") == size)
    is_query = F.col("id") % every == 0

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = curve_keys(matrix(batch["v"], size), curves).tolist() if batch.num_rows else []
            yield batch.append_column("keys", pa.array(keys, pa.list_(pa.int64())))

    keyed = rows.mapInArrow(add_keys, T.StructType([*rows.schema, T.StructField("keys", T.ArrayType(T.LongType()))]))
    keyed = stored(keyed, "neighbours")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = _cut(batches, WINDOW)
        before, current = None, next(parts, None)
        while current is not None:
            after = next(parts, None)
            near = [part for part in (before, current, after) if part is not None]
            ids, units = np.concatenate([p[0] for p in near]), np.concatenate([normalise(matrix(p[1], size)) for p in near])
            ids, once = np.unique(ids, return_index=True)  # where two curves meet, a vector can come twice
            units = units[once]
            own = current[0][current[0] % every == 0]
            scores = normalise(matrix(current[1], size))[current[0] % every == 0] @ units.T
            scores[own[:, None] == ids] = -2
            floor = np.partition(scores, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(own), -2.0)
            yield pa.RecordBatch.from_pydict({"id": own, "floor": floor.astype(float)})
            before, current = current, after

    along = keyed.select("id", "v", F.posexplode("keys").alias("curve", "key"))
    along = along.repartitionByRange("curve", "key", "id").sortWithinPartitions("curve", "key", "id").select("id", "v")
    floors = along.mapInArrow(windows, "id bigint, floor double").groupBy("id")
    # Rows that share an id can hold different vectors; the least floor is right for each.
    floors = floors.agg(F.when(F.count("*") > curves, F.min("floor")).otherwise(F.max("floor")).alias("floor"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, column, floor in _cut(batches, BLOCK):
            block = matrix(column, size)
            unit = normalise(block)
            centre = unit.mean(axis=0)
            centre = centre / max(np.sqrt(centre @ centre), 1e-12)
            radius = float(np.arccos(np.clip(unit @ centre, -1, 1)).max())
            packed = {"ids": ids.tobytes(), "block": block.tobytes(), "floors": floor.tobytes(), "centre": centre.tobytes()}
            yield pa.RecordBatch.from_pydict({name: [value] for name, value in packed.items()} | {"radius": [radius]})

    packed_schema = "ids binary, block binary, floors binary, centre binary, radius double"
    in_order = keyed.select("id", "v", F.get("keys", F.lit(0)).alias("key"), F.lit(0.0).alias("floor"))
    blocks = in_order.repartitionByRange("key", "id").sortWithinPartitions("key", "id").select("id", "v", "floor")
    blocks = stored(blocks.mapInArrow(pack, packed_schema), "neighbours")
    queries = in_order.where(is_query).groupBy("id").agg(F.min(F.struct("v", "key")).alias("q")).select("id", "q.*").join(floors, "id")
    queries = queries.repartitionByRange("key", "id").sortWithinPartitions("key", "id").select("id", "v", "floor")
    queries = queries.mapInArrow(pack, packed_schema)
    # Every block of queries meets every block of vectors, in groups of 16 blocks that share a copy of the queries.
    groups = 1 + blocks.count() // 16
    blocks = blocks.withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int"))
    queries = queries.toDF(*[f"q_{name}" for name in queries.columns]).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                centres = np.frombuffer(row["centre"]) @ np.frombuffer(row["q_centre"])
                apart = np.arccos(np.clip(centres, -1, 1)) - row["radius"] - row["q_radius"]
                floors = np.frombuffer(row["q_floors"])
                if np.cos(max(apart, 0)) < floors.min() - SLACK:
                    continue  # no vector of the block is near enough to any of the queries
                ids, query_ids = (np.frombuffer(row[name], np.int64) for name in ("ids", "q_ids"))
                block, queries = (np.frombuffer(row[name]).reshape(-1, size) for name in ("block", "q_block"))
                found = compare(query_ids, queries, floors, ids, block, k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "id", "score"])

    found = blocks.join(queries, "group").mapInArrow(search, "query_id bigint, id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", F.col("id").alias(id_column), "score")


def compare(query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, ids: np.ndarray, block: np.ndarray, k: int):
    """Query ids, ids and scores of the `k` best in the block for each query, as far as they reach its floor."""
    lengths, query_lengths = np.sqrt((block * block).sum(axis=1)), np.sqrt((queries * queries).sum(axis=1))
    scores = (queries @ block.T) / query_lengths[:, None] / lengths
    scores[query_ids[:, None] == ids] = -2
    if len(ids) > k:
        floors = np.maximum(floors, np.partition(scores, -k, axis=1)[:, -k])
    at, to = np.nonzero((scores >= floors[:, None] - SLACK) & (scores > -2))
    # Summed anew row by row: equal vectors get equal scores wherever they lie in a block.
    exact = np.concatenate([np.zeros(0)] + [(queries[a] * block[b]).sum(axis=1) for a, b in zip(_parts(at), _parts(to))])
    exact = exact / (query_lengths[at] * lengths[to])
    order = np.lexsort((ids[to], -exact, at))
    at, to, exact = at[order], to[order], exact[order]
    place = np.arange(len(at)) - np.searchsorted(at, at)
    return query_ids[at[place < k]], ids[to[place < k]], exact[place < k]


def _parts(values: np.ndarray) -> list[np.ndarray]:
    return [values[i : i + 65536] for i in range(0, len(values), 65536)]


def _cut(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray | None]]:
    """Ids, vectors and floors (if there) of every `rows` rows of the stream."""
    held = []
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            held.append(batch.slice(start, rows))
            if sum(part.num_rows for part in held) >= rows:
                yield _columns(held)
                held = []
    if held:
        yield _columns(held)


def _columns(batches: list[pa.RecordBatch]) -> tuple:
    table = pa.Table.from_batches(batches).combine_chunks()
    floor = table["floor"].to_numpy() if "floor" in table.column_names else None
    return table["id"].to_numpy(), table["v"].combine_chunks(), floor
