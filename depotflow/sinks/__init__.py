"""Writing reporting tables.

Targets are Parquet folders.  Every write replaces a whole table, replaces one
slice (a partition folder), or appends.

A table that is replaced as a whole lies in versions, ``<table>/v000001-...`` and so on.
Each replace writes a new version beside the others, and Spark marks it complete as
its last step.  Readers take the last complete version, so a write that stops at any
point changes nothing they see.  Old versions stay, for readers that still use them and
as a way back; remove them by the store's own retention rules.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# CSV files that give every value back: outer spaces, quotes, line breaks, microseconds
CSV_AS_STORED = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

VERSION = re.compile(r"v(\d{6,})-\w+")
COMPLETE = "_SUCCESS"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate and output tables.

    Read from the session: the context's checkpoint folder, else
    ``spark.checkpoint.dir``, else a folder under the session's table warehouse
    (``spark.sql.warehouse.dir``), which a cluster places on shared storage.
    """
    ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        ckpt = spark.conf.get("spark.checkpoint.dir", None)
        if not ckpt:
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            ckpt = f"{warehouse}/depotflow-work"
        spark.sparkContext.setCheckpointDir(ckpt)
        ckpt = spark.sparkContext.getCheckpointDir()
    return ckpt.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Default location of a reporting table under the shared folder."""
    return f"{shared_dir(spark)}/tables/{name}"


def materialise(df: DataFrame) -> DataFrame:
    """Compute the frame once into the shared checkpoint folder and cut its lineage,
    so a later replace cannot fail half way through a computation."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _hadoop_path(spark: SparkSession, path: str):
    """(file system, path) of Hadoop's API, which reaches every store that Spark reaches."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the version folders of a table, complete or not, in order."""
    files, folder = _hadoop_path(spark, path)
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder) if status.isDirectory()]
    return sorted(name for name in names if VERSION.fullmatch(name))


def new_version(spark: SparkSession, path: str) -> str:
    """Folder for the next version of a table.  It counts once ``complete_version`` or the end of a Spark
    write has marked it."""
    last = _versions(spark, path)[-1:]
    number = int(VERSION.fullmatch(last[0])[1]) + 1 if last else 1
    return f"{path}/v{number:06d}-{run_id()}"


def complete_version(spark: SparkSession, folder: str) -> None:
    """Make a version the current one.  Spark does this itself at the end of a write."""
    files, marker = _hadoop_path(spark, f"{folder}/{COMPLETE}")
    files.create(marker, True).close()


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the last complete version; ``path`` itself for a table without versions."""
    for name in reversed(_versions(spark, path)):
        files, marker = _hadoop_path(spark, f"{path}/{name}/{COMPLETE}")
        if files.exists(marker):
            return f"{path}/{name}"
    return path


def remove_version(spark: SparkSession, folder: str) -> None:
    """Delete a version.  Only for a version that the caller made in the same run."""
    files, made = _hadoop_path(spark, folder)
    files.delete(made, True)


def overwrite_table(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Full refresh: replace the whole table by a new version and return its folder.  Until all rows
    are written, readers see the old table; ``df`` itself may read it.

    With ``partition_by`` the rows are first range-partitioned on that column
    and a hash of the whole row, so a small slice is written by one task as one
    file (not one small file per task and slice), while a slice holding a large
    share of the rows is spread over as many tasks as its size needs."""
    folder = new_version(df.sparkSession, path)
    if partition_by:
        spread = F.xxhash64(*[F.col(c) for c in df.columns])
        writer = df.repartitionByRange(F.col(partition_by), spread).write.partitionBy(partition_by)
    else:
        writer = df.write
    # the marker is what readers look for, so it is written whatever the session's setting
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(folder)
    return folder


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(current_version(df.sparkSession, path))


def replace_slice(df: DataFrame, path: str, column: str, value: str) -> int:
    """Replace the rows of one partition value and keep every other slice;
    returns the number of rows written.

    The write uses dynamic partition overwrite: new files are staged and swap
    in for the ``column=value`` folder only when the job commits, so a failed
    run leaves the previous slice in place.  An empty result clears the slice,
    and a rerun with the same rows gives the same table.
    """
    path = current_version(df.sparkSession, path)
    rows = df.where(df[column] == value)
    written = Observation(f"slice_{column}")
    (
        rows.observe(written, F.count(F.lit(1)).alias("n"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
    n = int(written.get["n"])
    if n == 0:
        # nothing was staged for this value, so its old folder is still there
        empty = df.sparkSession.createDataFrame([], rows.drop(column).schema)
        empty.write.mode("overwrite").parquet(f"{path}/{column}={value}")
    return n


def read_table(
    spark: SparkSession, path: str, schema: StructType, partition_by: str | None = None
) -> DataFrame:
    """Read a reporting table back with its declared schema (partition values stay
    text, e.g. '202411' is not turned into a number)."""
    path = current_version(spark, path)
    reader = spark.read.schema(schema)
    if partition_by:
        reader = reader.option("basePath", path)
    return reader.parquet(path).select(*schema.fieldNames())


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The last complete version of a table, with the schema of its files."""
    return spark.read.parquet(current_version(spark, path))


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or no rows if there is none yet; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(current_version(spark, path))
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def filesystem_of(path: str):
    """(Arrow file system, path inside it) for a folder given as a plain path,
    a ``file:`` URI, or a URI Arrow's file systems understand (``s3://``,
    ``hdfs://``, ``gs://``).  Hadoop's name for S3, ``s3a://``, is taken too."""
    from pyarrow import fs

    path = re.sub("^s3[an]://", "s3://", path)

    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def write_single_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as the one CSV file ``path`` with a header row (only the
    header when there are no rows).

    The rows are computed in parallel and shuffled to a single writer task (the
    deliverable is one file); the writer's part file is then moved to ``path``
    and the staging folder this call made is removed."""
    from pyarrow import fs

    staging = f"{path}.{uuid.uuid4().hex}.staging"
    writer = df.repartition(1).write.options(**CSV_AS_STORED)
    writer.option("maxRecordsPerFile", 0).csv(staging)  # one file, whatever the session's limit
    filesystem, inner = filesystem_of(staging)
    _, target = filesystem_of(path)
    parts = sorted(
        info.path for info in filesystem.get_file_info(fs.FileSelector(inner))
        if info.base_name.startswith("part-")
    )
    if not parts:
        header = ",".join(df.columns) + "\n"
        with filesystem.open_output_stream(target) as out:
            out.write(header.encode())
    else:
        filesystem.move(parts[0], target)
    filesystem.delete_dir(inner)
    return path


def run_id() -> str:
    return uuid.uuid4().hex[:12]
