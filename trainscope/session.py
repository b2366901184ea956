"""Session settings and the shared folder used to cut lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins at run time
# (broadcast when a side turns out small, splitting skewed partitions of a sort-merge
# join such as the one long baseline run that holds a large share of all log rows).
# Streaming state (one best row per log file, one latest line per model) lives in
# RocksDB on local disk rather than on the executor heap.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "trainscope",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset."""
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return None


def check_reachable(folder: str, master: str) -> None:
    """Raise an error when executors on other machines can't share the folder."""
    one_machine = master == "local" or master.startswith("local[")
    if not one_machine and (folder.startswith(("file:", "/"))):
        raise ValueError(
            f"{folder} is on a local disk, which the executors of {master} do not share; "
            "set spark.checkpoint.dir to a folder on a shared file system"
        )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder. Where the session names none, one is set under the
    warehouse folder. On a cluster that must not be a local disk: every executor would write to its
    own, and what is read back would be incomplete."""
    found = checkpoint_dir(spark)
    if found is not None:
        return found
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    check_reachable(warehouse, spark.sparkContext.master)
    spark.sparkContext.setCheckpointDir(f"{warehouse}/_trainscope_checkpoints")
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, unused folder path under the shared folder, for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


# Where this process has written each materialized table, by the name of its folder.
_written: dict[str, str] = {}


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once and cut its lineage by writing it as a Parquet table in a
    fresh folder under the shared folder, then reading that table. Rows written there
    survive the loss of the executors that computed them, and every later reader sees
    exactly the same rows, which numbering helpers rely on. One job writes the rows,
    compressed and columnar, and readers scan only the columns they use."""
    spark = df.sparkSession
    path = fresh_folder(spark, "materialized")
    df.write.parquet(path)
    _written[path.rsplit("/", 1)[-1]] = path
    return spark.read.parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the tables under ``df`` that :func:`materialize` wrote in this process. Nothing may
    read them afterwards, results that are still lazy included."""
    hadoop = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path
    for name in {file.rsplit("/", 2)[-2] for file in df.inputFiles()}:
        if name in _written:
            path = hadoop(_written.pop(name))
            path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


# Rows of a long table that one task keeps in memory to drop copies or to group them.
ROWS_IN_A_TASK = 1 << 17
# Spark writes rows straight to files for up to this many tasks. When it deals them to more, a task first
# holds all rows it has read, which takes more memory than a few times the rows above.
TASKS_WRITTEN_DIRECTLY = 200


def in_small_parts(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over as many tasks as ``n_rows`` rows need. However long the table is, what a
    task must hold to group by these keys stays below a fixed size: ROWS_IN_A_TASK rows, or up to four times
    as many where that keeps the number of tasks at TASKS_WRITTEN_DIRECTLY."""
    parts = -(-n_rows // ROWS_IN_A_TASK)
    if parts > TASKS_WRITTEN_DIRECTLY:
        parts = max(TASKS_WRITTEN_DIRECTLY, -(-n_rows // (4 * ROWS_IN_A_TASK)))
    return df.repartition(max(1, parts), *keys)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
