"""Published tables: each write is a new immutable version, made visible
at once by a marker, so readers see the old or the new table, never part.

Layout under an output root::

    <root>/<table>/version=<v>/...        data files of one version
    <root>/<table>/_published/version=<v>  marker written after the data

A version that replaces some partitions of the one before holds only those; its
marker lists the partition folders of earlier versions that still belong to the
table. A version id sorts by creation time. A run that stops before its marker is
written leaves an invisible folder behind; the rerun writes a new version.
Old versions are kept; pruning them is left to the storage retention
policy of the deployment.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_ROOT_CONF = "spark.spendscope.outputRoot"


def output_root(spark: SparkSession) -> str:
    """Folder for published tables and stream checkpoints.

    ``spark.spendscope.outputRoot`` if set, else a ``spendscope`` folder inside the
    cluster's shared ``spark.checkpoint.dir``. Only a local-mode session with
    neither setting gets a fresh temporary folder of its own.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set spark.checkpoint.dir or {OUTPUT_ROOT_CONF} to a folder shared by the cluster"
            )
        ckpt = tempfile.mkdtemp(prefix="spendscope-")
        spark.sparkContext.setCheckpointDir(ckpt)
    return f"{ckpt.rstrip('/')}/spendscope"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: the session's shared checkpoint
    folder, or one under the output root when the session names none."""
    if spark.sparkContext.getCheckpointDir():
        return
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    spark.sparkContext.setCheckpointDir(ckpt or f"{output_root(spark)}/_checkpoints")


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and make it current.

    Returns the written version read back, so callers continue from the
    stored rows rather than recomputing the plan.
    """
    spark = df.sparkSession
    version = new_version()
    path = version_path(root, name, version)
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    mark_published(spark, root, name, version)
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt != "parquet" or not partition_by:
        reader = reader.schema(df.schema)
    # Partition columns come back last; keep the written column order.
    return reader.load(path).select(*df.columns)


class Written(NamedTuple):
    """A version that is written but not published: its rows and the folders of its files."""

    rows: DataFrame
    folders: list[str]


def write_version(df: DataFrame, root: str, name: str, partition_by: list[str]) -> Written:
    """Write rows beside table ``name`` without changing what readers see."""
    path = version_path(root, name, new_version())
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path)
    return Written(rows.select(*df.columns), _folders(rows))


def replace_partitions(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: list[str],
    replaced: list[tuple],
    balance: bool = True,
    added: list[str] | None = None,
) -> DataFrame:
    """Publish a version of table ``name`` whose partitions ``replaced`` (one
    tuple of the whole-number values of ``partition_by`` each) hold the rows of
    ``df`` and nothing else. All other partitions keep their files.

    ``df`` has no rows of other partitions, and may have none of a replaced
    one. It may be computed from the current version, which stays as it is.
    Rows that tasks already share evenly need no ``balance``: that saves their
    shuffle and gives each partition a file per task. ``added`` are folders of
    ``write_version`` whose rows join the table, whatever their partition.
    """
    spark = df.sparkSession
    gone = {"/".join(f"{c}={v}" for c, v in zip(partition_by, values)) for values in replaced}
    kept = [f for f in _folders(read_published(spark, root, name)) if f.split("/", 1)[1] not in gone]
    # Few files for each partition, and no task that holds a large one whole.
    balanced = df.hint("rebalance", *partition_by) if balance else df
    folders = kept + (added or []) + write_version(balanced, root, name, partition_by).folders
    if not folders:
        return publish(df.limit(0), root, name)
    mark_published(spark, root, name, new_version(), folders)
    return read_published(spark, root, name).select(*df.columns)


def _folders(table: DataFrame) -> list[str]:
    """The folders that hold the files of a published table, from ``version=`` on."""
    return sorted({"version=" + f.rsplit("/", 1)[0].split("/version=", 1)[1] for f in table.inputFiles()})


def version_path(root: str, name: str, version: str) -> str:
    return f"{root}/{name}/version={version}"


def mark_published(spark: SparkSession, root: str, name: str, version: str, folders: list[str] | None = None) -> None:
    """Make a fully written version the current one. ``folders`` lists where
    its files are, if not all in the version's own folder."""
    marker = spark.createDataFrame([(version, folders)], "published string, folders array<string>")
    marker.coalesce(1).write.mode("errorifexists").parquet(f"{root}/{name}/_published/version={version}")


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """The latest published version of a table, or None if never published."""
    try:
        markers = spark.read.schema("published string, version string").parquet(
            f"{root}/{name}/_published"
        )
        row = markers.agg(F.max("version").alias("v")).first()
    except Exception as exc:  # the marker folder does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return row["v"] if row else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a published table."""
    version = current_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"table {name} has not been published under {root}")
    marker = spark.read.schema("folders array<string>").parquet(f"{root}/{name}/_published/version={version}")
    folders = marker.first()["folders"]
    if folders is None:
        return spark.read.parquet(version_path(root, name, version))
    # The version a file came from is a folder level like the partitions.
    paths = [f"{root}/{name}/{folder}" for folder in folders]
    return spark.read.option("basePath", f"{root}/{name}").parquet(*paths).drop("version")


def dataset_root(spark: SparkSession, folder: str) -> str:
    """Output folder for jobs over one input folder: the output root plus a
    tag naming the folder, so runs over different inputs never mix."""
    import hashlib

    base = folder.rstrip("/").rsplit("/", 1)[-1] or "data"
    tag = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:8]
    return f"{output_root(spark)}/{base}-{tag}"
