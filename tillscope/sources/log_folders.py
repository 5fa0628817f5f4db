"""Receipt-log files read from folders, whatever their names start with.

Spark's own file readers pass over names that begin with ``_`` or ``.``, which
tills do produce, so the folders are listed and read here. Both steps run in
tasks: each folder is listed where its task runs, and the files found are dealt
out by size. Folders are local paths that all executors share, or URIs that
``pyarrow.fs`` can open (``s3://``, ``gs://``, ``hdfs://``, ``file:/``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import station_of
from ..session import written
from .receipt_logs import LOG_SUFFIX

TASK_BYTES = 128 << 20
"""Files of about this many bytes together are read by one task."""

BATCH_BYTES = 32 << 20
"""A task hands files on whenever they reach this size; a larger file goes alone."""

LISTING_SCHEMA = "folder string, source_file string, modification_time timestamp, length long"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    if "://" in folder or folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder


def list_log_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Every file directly inside the folders whose name ends in ``.TXT``: folder, source_file, modification_time, length.

    Subfolders are not searched. A folder that does not exist raises ``FileNotFoundError``.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                system, path = _open(folder)
                files = [f for f in system.get_file_info(fs.FileSelector(path)) if f.type == fs.FileType.File and f.base_name.endswith(LOG_SUFFIX)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([folder] * len(files), pa.string()),
                        pa.array([f.base_name for f in files], pa.string()),
                        pa.array([f.mtime_ns // 1000 if f.mtime_ns else None for f in files], pa.timestamp("us", "UTC")),
                        pa.array([f.size for f in files], pa.int64()),
                    ],
                    ["folder", "source_file", "modification_time", "length"],
                )

    names = spark.createDataFrame([(f,) for f in sorted(set(folders))], "folder string")
    return names.repartition(max(1, min(len(folders), 1000)), "folder").mapInArrow(listed, LISTING_SCHEMA)


def read_log_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The log files of the folders, as :func:`.receipt_logs.scan_receipt_logs` gives them.

    Raises ``FileNotFoundError`` when no folder holds a ``.TXT`` file.
    """
    listing = written(list_log_folders(spark, folders))
    found = listing.agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")).first()
    if not found.files:
        raise FileNotFoundError("no .TXT receipt log file in the given folders")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: list[int] = []
            contents: list[bytes] = []
            size = 0
            for row, (folder, name) in enumerate(zip(batch["folder"].to_pylist(), batch["source_file"].to_pylist(), strict=True)):
                system, path = _open(folder)
                with system.open_input_stream(f"{path.rstrip('/')}/{name}") as file:
                    contents.append(file.read())
                held.append(row)
                size += len(contents[-1])
                if size >= BATCH_BYTES or row == batch.num_rows - 1:
                    rows = batch.take(pa.array(held))
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(contents, pa.binary())], [*rows.schema.names, "content"])
                    held, contents, size = [], [], 0

    tasks = min(found.files, math.ceil(found.bytes / TASK_BYTES) + spark.sparkContext.defaultParallelism)
    files = listing.repartition(tasks, "folder", "source_file").mapInArrow(read, f"{LISTING_SCHEMA}, content binary")
    return files.select(
        "source_file",
        station_of("source_file").alias("station"),
        F.concat_ws("/", F.rtrim("folder", F.lit("/")), "source_file").alias("path"),
        "content",
        "modification_time",
    )
