"""Landed files, listed and read by tasks.

A busy landing folder holds a great many small files.  Spark's own file readers bring an
entry for each of them to the driver, a stream's even several times.  Here the driver
knows only the hour folders: tasks list them and open the files.

A stream follows a list: before it starts, the files that its list does not name yet are
added, and the stream reads the list's new rows.  Only what the list names counts as
known, so a run that stopped while adding to it loses and doubles nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.session import ship_package

FILES = "file_path string"
FILES_PER_PART = 1000
_CHUNK = 8 << 20
_Batches = Iterator[pa.RecordBatch]


def open_store(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """File system and path for tasks, which have no JVM at hand."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = f"file://{path.removeprefix('file:')}"
    return arrow_fs.FileSystem.from_uri(path)


def hour_folders(spark: SparkSession, root: str, topic: str = "[!_]*") -> set[tuple[str, ...]]:
    """Topic, date and hour of the landed folders under ``root``."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root}/{topic}/*/*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return {tuple(s.getPath().toString().split("/")[-3:]) for s in found or [] if s.isDirectory()}


def files_in(spark: SparkSession, root: str, folders: Iterable[tuple[str, ...]]) -> DataFrame:
    """``file_path`` (relative to ``root``) of the JSON files directly in these folders."""

    def run(batches: _Batches) -> _Batches:
        system, base = open_store(root)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                found = system.get_file_info(arrow_fs.FileSelector(f"{base}/{folder}"))
                names = [f.base_name for f in found if f.type == arrow_fs.FileType.File]
                paths = [f"{folder}/{n}" for n in names if n.endswith(".json") and n[0] not in "._"]
                yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["file_path"])

    ship_package(spark)
    rows = [("/".join(f),) for f in sorted(folders)]
    return spark.createDataFrame(rows, "folder string").mapInArrow(run, FILES)


def spread(files: DataFrame) -> DataFrame:
    """The same files dealt out evenly, so that tasks share those of a busy hour."""
    return files.repartition(4 * files.sparkSession.sparkContext.defaultParallelism)


def _lines_in(stream: pa.NativeFile) -> Iterator[bytes]:
    rest = b""
    while chunk := stream.read(_CHUNK):
        # The last piece may go on in the next chunk.
        *lines, rest = (rest + chunk).splitlines(keepends=True)
        yield from lines
    if rest:
        yield rest


def read_lines(files: DataFrame, root: str) -> DataFrame:
    """``file_path`` and ``line`` of every line in the files named by ``files``; one task reads a file."""

    def run(batches: _Batches) -> _Batches:
        system, base = open_store(root)
        paths, lines, size = [], [], 0

        def filled() -> pa.RecordBatch:
            columns = [pa.array(paths, pa.string()), pa.array(lines, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["file_path", "line"])

        for batch in batches:
            for path in batch.column(0).to_pylist():
                with system.open_input_stream(f"{base}/{path}", compression=None) as stream:
                    for line in _lines_in(stream):
                        paths.append(path)
                        lines.append(line.rstrip(b"\r\n"))
                        size += len(line)
                        if size >= _CHUNK:
                            yield filled()
                            paths, lines, size = [], [], 0
        yield filled()

    ship_package(files.sparkSession)
    read = files.select("file_path").mapInArrow(run, "file_path string, line binary")
    return read.select("file_path", F.col("line").cast("string").alias("line"))


def list_new_files(spark: SparkSession, root: str, topic: str, listed: str, share: int) -> None:
    """Add the topic's files that the list at ``listed`` does not name, ``share`` to each part of the list."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(listed)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    # Merged, as a long list would not fit a broadcast.
    known = spark.read.schema(FILES).parquet(listed).hint("merge")
    new = files_in(spark, root, hour_folders(spark, root, topic)).join(known, "file_path", "left_anti").persist()
    if count := new.count():
        parts = -(-count // share)
        numbered = new.rdd.zipWithIndex().map(lambda found: (found[1] // share, tuple(found[0])))
        spark.createDataFrame(numbered.partitionBy(parts, int).values(), FILES).write.mode("append").parquet(listed)
    new.unpersist()


def stream_new_files(
    spark: SparkSession, root: str, topic: str, listed: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``file_path`` of the topic's files that are new to the list at ``listed``, as a stream."""
    # Each part of the list is read by one task, so a micro-batch takes several.
    parts = min(max_files_per_trigger or FILES_PER_PART, spark.sparkContext.defaultParallelism)
    share = max_files_per_trigger // parts if max_files_per_trigger else FILES_PER_PART
    list_new_files(spark, root, topic, listed, share)
    reader = spark.readStream.schema(FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", parts)
    return reader.parquet(listed)
