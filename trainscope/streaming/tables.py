"""Tables that streaming jobs write one micro-batch at a time.

Every batch writes folders of its own, named by its number, and a replayed batch replaces them,
so applying a batch twice leaves the same table. Spark marks a finished write with ``_SUCCESS``;
what was cut short is never read.

An appended table is all finished batches together. A table by day has a folder for each day and in it one
for each batch, so that looking at a few days opens nothing else. A keyed table holds one row per key: it is
split into parts by a hash of the key, and a batch rewrites only the parts it touches, then lists
where the current version of every part lies. Readers take the newest list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

PARTS = 64
# Rows of a day that go into one file.
ROWS_IN_A_FILE = 1 << 20


def _path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch={batch_id:012d}"


def finished_batches(spark: SparkSession, folder: str, before: int | None = None) -> list[int]:
    """Numbers of the batches written completely, ascending."""
    root, fs = _path(spark, folder)
    if not fs.exists(root):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
    numbers = sorted(int(n.removeprefix("batch=")) for n in names if n.startswith("batch="))
    return [
        n
        for n in numbers
        if (before is None or n < before) and fs.exists(_path(spark, f"{batch_path(folder, n)}/_SUCCESS")[0])
    ]


def read_batches(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows of all finished batches, or of those before a batch."""
    paths = [batch_path(folder, n) for n in finished_batches(spark, folder, before)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(folder, batch_id))


def write_days(rows: DataFrame, folder: str, batch_id: int, n_rows: dict[str, int] | None = None) -> None:
    """Add a batch to a table by day; ``rows`` have the day as text. Writing a batch again replaces it.

    ``n_rows`` tells how many rows each day has at most (without it, they are counted): a day gets as many files
    as these need, so a batch that holds many days does not write many small ones."""
    if n_rows is None:
        n_rows = {r["day"]: r["count"] for r in rows.groupBy("day").count().collect()}
    files = [(day, n // ROWS_IN_A_FILE + 1) for day, n in n_rows.items()]
    (
        rows.join(F.broadcast(rows.sparkSession.createDataFrame(files, "day string, files long")), "day")
        .repartition("day", F.pmod("file_id", F.col("files")))
        .select(*rows.columns, F.lit(batch_id).cast("long").alias("batch"))
        .sortWithinPartitions("day", "file_id")  # statistics tell which files hold the rows of a log
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "batch")
        .parquet(folder)
    )


def read_days(spark: SparkSession, folder: str, schema: StructType, days: Iterable[str] | None = None) -> DataFrame:
    """The rows of some days, or of all, with ``day`` and ``batch``."""
    schema = StructType([*schema.fields, StructField("day", StringType()), StructField("batch", LongType())])
    paths = [folder] if days is None else [f"{folder}/day={day}" for day in days]
    found = []
    for path in paths:
        place, fs = _path(spark, path)
        if fs.exists(place):
            found.append(path)
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*found)


def _current_parts(spark: SparkSession, table_dir: str, before: int | None = None) -> dict[int, str]:
    """Where the current version of each part lies."""
    lists = finished_batches(spark, f"{table_dir}/_current", before)
    if not lists:
        return {}
    newest = spark.read.schema("part int, path string").parquet(batch_path(f"{table_dir}/_current", lists[-1]))
    return {r["part"]: f"{table_dir}/{r['path']}" for r in newest.collect()}


def read_keyed(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The current version of a keyed table: one row per key."""
    paths = sorted(_current_parts(spark, table_dir).values())
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_batch(
    batch: DataFrame, table_dir: str, batch_id: int, keys: list[str], fold: Callable[[DataFrame], DataFrame]
) -> None:
    """Merge a batch into a keyed table. ``fold`` reduces rows to one per key, and folding its own
    output with more rows must equal folding all rows at once."""
    spark = batch.sparkSession
    part = F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("int")
    changes = fold(batch).withColumn("part", part).persist()
    try:
        touched = [r["part"] for r in changes.select("part").distinct().collect()]
        current = _current_parts(spark, table_dir, before=batch_id)
        schema = changes.drop("part").schema
        stored = [current[p] for p in touched if p in current]
        merged = changes.drop("part")
        if stored:
            merged = fold(merged.unionByName(spark.read.schema(schema).parquet(*stored)))
        merged.select(*schema.names, part.alias("part")).write.mode("overwrite").partitionBy("part").parquet(
            batch_path(table_dir, batch_id)
        )
        place = batch_path("", batch_id).lstrip("/")
        paths = {p: path.removeprefix(f"{table_dir}/") for p, path in current.items()}
        paths |= {p: f"{place}/part={p}" for p in touched}
        listed = spark.createDataFrame(sorted(paths.items()), "part int, path string").coalesce(1)
        write_batch(listed, f"{table_dir}/_current", batch_id)
    finally:
        changes.unpersist()
