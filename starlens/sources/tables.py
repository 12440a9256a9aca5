"""Writing tables: full refreshes, clustered layouts, JSON export and atomic publishing.

Parquet folders cannot be replaced atomically, and a set of tables even less so. A
published table set therefore lives under ``<root>/<version>/<table>``; a version becomes
visible only when a commit record naming it is appended to ``<root>/_commits`` after every
table of the version is fully written (and, for the star, validated). Readers take the
version committed last, so a stopped or failed run leaves the previous set in force.

A version can be committed as a named release, which stays readable under that name, and with
the state of the files it was made from, so readers can tell whether it is still current.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.session import new_run_dir, partitions_for, shuffle_partitions

COMMITS = "_commits"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Full-refresh load: replace whatever ``path`` held with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and return it read back.

    The result has no lineage, so later steps neither repeat the work nor depend on the
    executors that did it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clustered(df: DataFrame, cluster_by: Sequence[str | Column], partitions: int | None = None) -> DataFrame:
    """Lay rows out range-partitioned and sorted by ``cluster_by``.

    Written files then carry tight min/max statistics on those columns, which lets Parquet
    readers skip row groups for range and equality filters on them.
    """
    if not cluster_by:
        return df
    n = partitions or shuffle_partitions(df.sparkSession)
    return df.repartitionByRange(n, *cluster_by).sortWithinPartitions(*cluster_by)


def write_clustered(df: DataFrame, path: str, cluster_by: Sequence[str], partitions: int | None = None) -> None:
    write_table(clustered(df, cluster_by, partitions), path)


def json_object(*columns: str | Column) -> Column:
    """The columns as one JSON object: decimals as numbers, dates as ISO text, NULLs kept."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def json_lines(df: DataFrame) -> DataFrame:
    """One JSON object per row, in a single ``json`` column."""
    return df.select(json_object(*df.columns).alias("json"))


def export_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines, keeping NULL fields as ``null``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def new_version() -> str:
    return f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("committed_at_ms", T.LongType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("release", T.StringType()),
    T.StructField("made_from", T.StringType()),
])


def stage_tables(root: str, version: str, frames: Mapping[str, DataFrame],
                 layouts: Mapping[str, Sequence[str]] | None = None,
                 rows: Mapping[str, int] | None = None) -> dict[str, str]:
    """Write each frame under ``<root>/<version>/<name>``, clustered by its layout.

    ``rows`` are the sizes of the frames, as far as known; large ones are sorted in more tasks.

    The writes are independent Spark jobs submitted together, so small tables do not wait
    for the large one and the cluster stays busy.
    """
    layouts, rows = layouts or {}, rows or {}
    paths = {name: f"{root}/{version}/{name}" for name in frames}
    with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
        pending = [pool.submit(write_table, clustered(
            frame, layouts.get(name, ()), partitions_for(frame.sparkSession, rows.get(name, 0))), paths[name])
                   for name, frame in frames.items()]
        for job in pending:
            job.result()
    return paths


def commit_version(spark: SparkSession, root: str, version: str, tables: Sequence[str],
                   release: str | None = None, made_from: str | None = None) -> None:
    """Make ``version`` the current one: append its commit record."""
    if release is not None and find_version(spark, root, release=release):
        raise ValueError(f"release {release!r} exists under {root}")
    record = spark.createDataFrame([(version, int(time.time() * 1000), list(tables), release, made_from)], _COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{root}/{COMMITS}")


def find_version(spark: SparkSession, root: str, **having: str) -> str | None:
    """The version committed last whose record has the given values, if there is one."""
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).json(f"{root}/{COMMITS}")
        for field, value in having.items():
            commits = commits.where(F.col(field) == value)
        return commits.agg(F.max_by("version", F.struct("committed_at_ms", "version"))).first()[0]
    except Exception as exc:  # no commit folder yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def current_version(spark: SparkSession, root: str) -> str | None:
    return find_version(spark, root)


def files_state(spark: SparkSession, paths: Sequence[str]) -> str:
    """A short text that changes when a file under ``paths`` is added, removed or rewritten.

    Only names, sizes and times are read, not the files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    state = files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return "-".join(map(str, state))


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(f"{root}/{version}/{name}")


def publish_tables(spark: SparkSession, root: str, frames: Mapping[str, DataFrame],
                   layouts: Mapping[str, Sequence[str]] | None = None) -> str:
    """Stage every frame, then commit them together. Returns the new version."""
    version = new_version()
    stage_tables(root, version, frames, layouts)
    commit_version(spark, root, version, list(frames))
    return version
