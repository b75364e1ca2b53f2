"""Storage utilities for job outputs and append-only versioned tables.

A *versioned table* is a directory of Spark outputs named ``<number>_<tag>_<attempt>``. A version
is committed once Spark writes its ``_SUCCESS`` marker. Readers therefore never see a partial write,
an interrupted job simply writes another attempt, and nothing is deleted or renamed, which also
makes the layout safe on object stores. Each table supports a single writer at a time.
"""

import itertools
import math
import re
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit, max_by, struct

VERSION_NAME = re.compile(r"(\d+)_([A-Za-z0-9.-]+)_(\d+)")

# An upsert compacts the table once its snapshot spans this many versions.
MAX_VERSIONS_PER_READ = 10

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class TableVersion(NamedTuple):
    """A committed version of a versioned table."""

    number: int
    tag: str
    path: str


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Ensure a checkpoint directory is set for ``checkpoint()`` and return its path.

    Uses the session's ``spark.checkpoint.dir``. Only a local session falls back to a temporary
    directory, because on a cluster it would not be visible to the executors.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="casesift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no output directory."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the block as soon as the query finishes.

    Otherwise they remain until the driver runs garbage collection and accumulate in iterative jobs.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


class Workspace:
    """Context manager that stores intermediate tables in a scratch directory, deleted on exit.

    Like a checkpoint, a stored table truncates lineage and survives executor loss. Unlike one, it
    is compressed and can be deleted when no longer needed. A workspace only deletes its own tables.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "workspace")
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self._remove(self._folder)

    def store(self, table: DataFrame) -> DataFrame:
        """Materialize a table to Parquet and return a DataFrame backed by those files."""

        def materialize(path: str) -> DataFrame:
            table.write.parquet(path, compression="zstd")
            return self._spark.read.schema(table.schema).parquet(path)

        return self.store_with(materialize)

    def store_with(self, materialize: Callable[[str], DataFrame]) -> DataFrame:
        """Like ``store``, using a callback that writes a table to a new path and reads it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with short_lived_shuffles(self._spark):
            materialized_df = materialize(path)
        self._paths[materialized_df] = path
        return materialized_df

    def discard(self, table: DataFrame) -> None:
        """Delete a table's files if this workspace materialized it."""
        if table in self._paths:
            self._remove(self._paths.pop(table))

    def _remove(self, location: str) -> None:
        file_system, path = _hadoop_path(self._spark, location)
        file_system.delete(path, True)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame, avoiding the Python workers that an empty list would start."""
    row = lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(0, numPartitions=1).select(row).select("row.*")


def path_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists, on any file system that Spark supports."""
    file_system, path = _hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, since the catalog resolves relative paths incorrectly."""
    file_system, path = _hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def fail_if_exists(spark: SparkSession, *folders: str) -> None:
    """Fail fast if an output directory already exists or is listed more than once."""
    if len(set(folders)) < len(folders):
        raise ValueError(f"each output needs a folder of its own: {folders}")
    for folder in folders:
        if path_exists(spark, folder):
            raise FileExistsError(f"the output folder already exists: {folder}")


def write_with_metrics(rows: DataFrame, path: str, *metrics: Column) -> dict:
    """Write Parquet and return named aggregate metrics computed in the same pass.

    Spark only counts the successful attempt of each write task, so retries are not double-counted.
    """
    observation = Observation()
    rows.observe(observation, *metrics).write.parquet(path)
    return observation.get


def resolve_stage_dir(
    spark: SparkSession, folder: str, last_part: str = ""
) -> tuple[str, bool]:
    """Return a restartable stage's output directory and whether a previous run completed it.

    Partial output from an interrupted run is left in place and the stage uses ``<folder>-2``, and
    so on. For a stage with several outputs, ``last_part`` names the subdirectory written last.
    """
    for attempt in itertools.count(1):
        path = folder if attempt == 1 else f"{folder}-{attempt}"
        is_complete = path_exists(
            spark, "/".join(filter(None, [path, last_part, "_SUCCESS"]))
        )
        if is_complete or not path_exists(spark, path):
            return path, is_complete


def new_version_path(table: str, version_number: int = 0, tag: str = "full") -> str:
    """Return a unique path for one attempt at writing a table version."""
    name = f"{version_number:010d}_{tag}_{time.time_ns()}"
    if not VERSION_NAME.fullmatch(name):
        raise ValueError(f"a tag holds only letters, digits, dots and hyphens: {tag!r}")
    return f"{table}/{name}"


def versions_newest_first(
    spark: SparkSession, table: str, before: float = math.inf
) -> Iterator[TableVersion]:
    """Yield a table's committed versions numbered below ``before``, newest first.

    Only the latest committed attempt of each version is used, so a version can safely be written
    twice, as happens when a stream replays a micro-batch. ``_SUCCESS`` markers are checked lazily,
    which keeps lookups fast on tables with a long history.
    """
    if re.search(r"[*?\[\]{}\\]", table):
        raise ValueError(f"Spark would read this table path as a pattern: {table}")
    file_system, pattern = _hadoop_path(spark, f"{table}/*")
    seen = set()
    for status in reversed(file_system.globStatus(pattern)):
        version_dir = status.getPath()
        match = VERSION_NAME.fullmatch(version_dir.getName())
        if not match or int(match[1]) >= before or (match[1], match[2]) in seen:
            continue
        if file_system.exists(version_dir.suffix("/_SUCCESS")):
            seen.add((match[1], match[2]))
            yield TableVersion(int(match[1]), match[2], f"{table}/{match[0]}")


def list_versions(spark: SparkSession, table: str) -> list[TableVersion]:
    """Return all committed versions of a table, oldest first."""
    return sorted(versions_newest_first(spark, table))


def latest_version(
    spark: SparkSession, table: str, before: float = math.inf
) -> TableVersion | None:
    """Return the latest committed version numbered below ``before``, or None."""
    return next(versions_newest_first(spark, table, before), None)


def get_snapshot_paths(
    spark: SparkSession, table: str, before: float = math.inf
) -> list[str]:
    """Return the paths of an upserted table's latest full version and all subsequent deltas."""
    paths = []
    for version in versions_newest_first(spark, table, before):
        paths.append(version.path)
        if version.tag == "full":
            break
    return paths


def get_latest_records(rows: DataFrame, key: str, recency: Sequence[str]) -> DataFrame:
    """Return the latest record per key, ordered by the ``recency`` columns with nulls as oldest.

    Uses an aggregate instead of a window so that skewed keys are reduced before the shuffle.
    """
    latest_record = max_by(struct(*rows.columns), struct(*recency))
    return rows.groupBy(key).agg(latest_record.alias("newest")).select("newest.*")


def upsert(
    updates: DataFrame,
    table: str,
    version_number: int,
    key: str,
    recency: Sequence[str],
) -> None:
    """Upsert ``updates`` into a table as ``version_number``, keeping the latest record per key.

    Rewriting a large table for every small batch would cost far more than the batch itself. Each
    upsert therefore writes only the batch's latest record per key, and ``read_upserted`` merges the
    versions on read. Every few batches the table is compacted into a full version to keep reads
    fast. The result is independent of batch order, batch size and replays.
    """
    spark = updates.sparkSession
    paths = get_snapshot_paths(spark, table, before=version_number)
    tag = "changes" if paths else "full"
    if len(paths) >= MAX_VERSIONS_PER_READ:
        updates = spark.read.schema(updates.schema).parquet(*paths).unionByName(updates)
        tag = "full"
    # Store the ordering columns in the key column's metadata so readers need not supply them.
    latest_df = get_latest_records(updates, key, recency).withMetadata(
        key, {"recency": list(recency)}
    )
    latest_df.write.parquet(new_version_path(table, version_number, tag))


def read_upserted(
    spark: SparkSession, table: str, schema: str | None = None
) -> DataFrame:
    """Return the latest record for each key of an upserted table.

    If the table has no committed version, return an empty DataFrame when ``schema`` is given and
    raise ``LookupError`` otherwise.
    """
    paths = get_snapshot_paths(spark, table)
    if not paths and schema is None:
        raise LookupError(f"there is no complete version of the table {table}")
    if not paths:
        return spark.createDataFrame([], schema)
    snapshot_df = spark.read.parquet(*paths)
    (key_field,) = (
        field for field in snapshot_df.schema if "recency" in field.metadata
    )
    return get_latest_records(
        snapshot_df, key_field.name, key_field.metadata["recency"]
    )


def _hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location; PySpark has no public API for these."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
