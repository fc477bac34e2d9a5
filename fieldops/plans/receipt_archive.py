"""Receipt photos packed into ZIP archives, with an index from deliveries to photos."""

from __future__ import annotations

import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.operators.receipts import file_extension, file_stem, receipt_outcomes
from fieldops.session import ship_package, stored

INDEX = "id string, fetch_id bigint, size bigint, sha256 string, same_photo bigint, archive string, file_name string"


def archive_index(deliveries: DataFrame, fetches: DataFrame) -> DataFrame:
    """Every delivery whose receipt photo was fetched: the attempt, the photo's size and hash, and a file name of its own.

    `same_photo` counts the deliveries whose photo has the same bytes. The photo is that of the latest attempt that
    returned any bytes. File names are the download names; where several are equal but for letter case, all but the
    smallest id get a hash of their id added. Slashes become underscores.

    Photos are hashed where they are read; after that only slim rows are shuffled. Counts and first ids are summed per task
    before they are joined back, so a photo or name shared by very many deliveries is no large group.
    """
    photo = [F.length("content").cast("bigint").alias("size"), F.sha2("content", 256).alias("sha256")]
    attempts = fetches.where((F.col("http_status") == 200) & (F.length("content") > 0))
    attempts = stored(attempts.select("fetch_id", "url", "fetched_at", "http_status", "content_type", "error", *photo), "receipt_archive")
    rows = receipt_outcomes(deliveries, attempts, keep=("date_livraison", "provenance")).where("fetch_id is not null")
    rows = rows.join(attempts.select("fetch_id", "size", "sha256"), "fetch_id")
    safe = [F.translate(part, "/\\", "__").alias(name) for part, name in ((file_stem(), "stem"), (file_extension(F.col("mime")), "ext"))]
    rows = rows.select("id", "fetch_id", "size", "sha256", *safe)
    rows = rows.withColumn("name_key", F.lower(F.upper(F.concat_ws(".", "stem", "ext"))))

    rows = stored(rows, "receipt_archive")
    same = rows.groupBy("sha256").agg(F.count("*").alias("same_photo"))
    first = rows.groupBy("name_key").agg(F.min("id").alias("first_id"))
    own = F.when(F.col("id") == F.col("first_id"), F.col("stem")).otherwise(F.concat_ws("_", "stem", F.substring(F.sha2("id", 256), 1, 16)))
    rows = rows.join(same, "sha256").join(first, "name_key")
    return rows.select("id", "fetch_id", "size", "sha256", "same_photo", F.concat_ws(".", own, "ext").alias("file_name"))


def pack_receipts(deliveries: DataFrame, fetches: DataFrame, out_dir: str, archive_bytes: int = 1 << 30) -> DataFrame:
    """Write every fetched receipt photo into ZIP archives in `out_dir`; `archive_index` with the `archive` of each file.

    Each task writes one archive of about `archive_bytes`, photo after photo. It gets its final name when it is complete,
    and a task that runs again replaces it, so a lost executor leaves no photo twice in the archives.
    """
    spark = deliveries.sparkSession
    ship_package(spark)
    index = stored(archive_index(deliveries, fetches), "receipt_archive")
    archives = 1 + (index.agg(F.sum("size")).first()[0] or 0) // archive_bytes
    photos = index.join(fetches.select("fetch_id", "content"), "fetch_id").repartition(archives, "id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((batch for batch in batches if batch.num_rows), None)
        if first is None:
            return
        target, root = fs.FileSystem.from_uri(out_dir)
        target.create_dir(root, recursive=True)
        name, unfinished = f"receipts-{TaskContext.get().partitionId():05d}.zip", f"{root}/_unfinished-{uuid.uuid4().hex}"
        with target.open_output_stream(unfinished, compression=None) as out, zipfile.ZipFile(out, "w") as archive:
            batch = first
            while batch is not None:
                for file_name, content in zip(batch["file_name"], batch["content"]):
                    archive.writestr(zipfile.ZipInfo(file_name.as_py()), content.as_py())
                path = pa.array([f"{out_dir}/{name}"] * batch.num_rows)
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns[:-2]), path, batch["file_name"]], names=[*columns[:-2], "archive", "file_name"])
                batch = next(batches, None)
        target.move(unfinished, f"{root}/{name}")

    columns = ["id", "fetch_id", "size", "sha256", "same_photo", "file_name", "content"]
    return stored(photos.select(columns).mapInArrow(pack, INDEX), "receipt_archive")
