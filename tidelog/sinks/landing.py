"""Landing topic records as JSON-lines files by topic, date and hour.

Files go under ``<root>/<topic>/<yyyy-MM-dd>/<HH>/``, hold at most
``max_records`` records of one topic partition, date and hour, are uncompressed
and keep null fields.  Topics may grow and be landed again into the same
folder, from any offset: a record that the folder holds already is not written again,
and landed files are never changed.

The tasks write the final files themselves, through a data source of this module.
While a run writes, a mark under ``_writing`` names it, and readers pass over its
files; removing the mark publishes all of them at once.  A stopped run leaves its
mark, so nothing of it is ever seen.  One run at a time lands into a folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from tidelog.functions.landing import file_stem, landing_date, landing_hour, utc_wall_clock
from tidelog.session import ship_package
from tidelog.sources.files import files_in, hour_folders, open_store, read_lines, spread

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.StringType()),
    ]
)
#: Folders of runs that still write, and of reports on those that ended.
WRITING = "_writing"
RUNS = "_runs"
_FOLDER = ("topic", "date", "hour")


def landing_frame(records: DataFrame) -> DataFrame:
    """Records as landed: text key and value, partition, offset, time and folder labels."""
    wall = utc_wall_clock(records, "timestamp")
    return records.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "partition",
        "offset",
        F.date_format(wall, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("timestamp"),
        "topic",
        landing_date(wall).alias("date"),
        landing_hour(wall).alias("hour"),
    )


@dataclass
class Written(WriterCommitMessage):
    """What one task wrote."""

    folders: set[str]
    files: int
    records: int


class LandingWriter(DataSourceWriter):
    """Writes each task's sorted lines to files and publishes them together."""

    def __init__(self, root: str, run: str, max_records: int):
        self.root, self.run, self.max_records = root, run, max_records

    def write(self, iterator: Iterator[Row]) -> Written:
        system, root = open_store(self.root)
        done, group, lines, name = Written(set(), 0, 0), None, [], ""

        def close() -> None:
            if lines:
                folder = "/".join([root, *group[:3]])
                system.create_dir(folder, recursive=True)
                with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
                    out.write("".join(f"{line}\n" for line in lines).encode())
                done.folders.add(folder)
                done.files += 1
                done.records += len(lines)
                lines.clear()

        for row in iterator:
            if len(lines) == self.max_records or group != row[:4]:
                close()
                # A repeated task writes the same files under the same names.
                group, name = row[:4], f"{row.stem}.{self.run}.json"
            lines.append(row.line)
        close()
        return done

    def commit(self, messages: list[Written | None]) -> None:
        system, root = open_store(self.root)
        done = [m for m in messages if m]
        report = {"files": sum(m.files for m in done), "records": sum(m.records for m in done)}
        system.create_dir(f"{root}/{RUNS}", recursive=True)
        with system.open_output_stream(f"{root}/{RUNS}/{self.run}.json", compression=None) as out:
            out.write(json.dumps(report).encode())
        system.delete_file(f"{root}/{WRITING}/{self.run}")

    def abort(self, messages: list[Written | None]) -> None:
        """Remove this run's files from the folders of tasks that ended; the mark stays and hides all others."""
        system, _ = open_store(self.root)
        for folder in set().union(*(m.folders for m in messages if m)):
            for file in system.get_file_info(arrow_fs.FileSelector(folder)):
                if file.base_name.endswith(f".{self.run}.json"):
                    system.delete_file(file.path)


class LandingFiles(DataSource):
    """The data source behind :func:`write_landing`; rows carry a folder, a file name and a finished line."""

    @classmethod
    def name(cls) -> str:
        return "tidelog_landing"

    def schema(self) -> str:
        return "topic string, date string, hour string, partition int, stem string, line string"

    def writer(self, schema: T.StructType, overwrite: bool) -> LandingWriter:
        return LandingWriter(self.options["path"], self.options["run"], int(self.options["max_records"]))


def write_landing(records: DataFrame, root: str, max_records: int = 20) -> int:
    """Land the records that ``root`` does not hold yet; returns the number of files written.

    Only landed folders that the records belong to are read again to find what is missing.
    """
    spark, root = records.sparkSession, root.rstrip("/")
    rows = landing_frame(records)
    if stored := hour_folders(spark, root):
        # One row for each topic and hour.
        shared = stored & {tuple(r) for r in rows.select(*_FOLDER).distinct().collect()}
        if shared:
            known = read_landed(spark, root, shared).select("topic", "partition", "offset").distinct()
            rows = rows.join(known, ["topic", "partition", "offset"], "left_anti")
    line = F.to_json(F.struct(*LANDED_SCHEMA.names), {"ignoreNullFields": "false"})
    stem = file_stem(F.col("partition"), F.col("offset"))
    run = uuid.uuid4().hex[:12]
    system, path = open_store(root)
    system.create_dir(f"{path}/{WRITING}", recursive=True)
    system.open_output_stream(f"{path}/{WRITING}/{run}").close()
    ship_package(spark)
    spark.dataSource.register(LandingFiles)
    (
        # Sorted by range, so that the records of one busy hour are shared out too.
        rows.repartitionByRange(*_FOLDER, "partition", "offset")
        .sortWithinPartitions(*_FOLDER, "partition", "offset")
        .select(*_FOLDER, "partition", stem.alias("stem"), line.alias("line"))
        .write.format(LandingFiles.name())
        .mode("append")
        .options(run=run, max_records=max_records)
        .save(root)
    )
    with system.open_input_stream(f"{path}/{RUNS}/{run}.json", compression=None) as report:
        return json.loads(report.read())["files"]


def _unfinished(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root}/{WRITING}/*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return [status.getPath().getName() for status in found or []]


def _full_path(spark: SparkSession, root: str) -> str:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def read_landed(spark: SparkSession, root: str, folders: set[tuple[str, ...]] | None = None) -> DataFrame:
    """Published records with topic, date and hour from their folders; all of them, or those of some folders."""
    root = root.rstrip("/")
    files = files_in(spark, root, hour_folders(spark, root) if folders is None else folders)
    run = F.element_at(F.split("file_path", r"\."), -2)
    if hidden := _unfinished(spark, root):
        files = files.where(~run.isin(hidden))
    # Parsed once, whichever fields are asked for.
    record = F.from_json("line", LANDED_SCHEMA)
    raw = read_lines(spread(files), root).select("file_path", F.explode(F.array(record)).alias("record"))
    parts = F.split("file_path", "/")
    return raw.select(
        parts[0].alias("topic"),
        parts[1].alias("date"),
        parts[2].alias("hour"),
        "record.partition",
        "record.offset",
        "record.value",
        F.concat(F.lit(f"{_full_path(spark, root)}/"), "file_path").alias("landed_file"),
    )
