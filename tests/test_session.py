"""Lineage cuts: a materialized result is the same rows, read from a fresh folder under
the session's checkpoint folder."""

import os

import pytest
from pyspark.sql import functions as F

from trainscope.session import ROWS_IN_A_TASK, check_reachable, checkpoint_dir, discard, in_small_parts, materialize


def _path(uri: str) -> str:
    # file:/x, file:///x and /x name the same local path.
    return "/" + uri.removeprefix("file:").lstrip("/").rstrip("/")


def test_materialize_keeps_rows_and_uses_the_shared_folder(spark):
    # Made-up rows with a NULL, a repeated row and a struct column.
    df = spark.createDataFrame(
        [(1, "a", 0.5), (2, None, None), (2, None, None), (3, "c", 1.5)], "k long, name string, v double"
    ).withColumn("best", F.struct("name", "v"))
    out = materialize(df)
    assert sorted(out.collect()) == sorted(df.collect())
    assert out.schema.simpleString() == df.schema.simpleString()
    files = out.inputFiles()
    shared = _path(checkpoint_dir(spark))
    assert files and all(_path(f).startswith(shared + "/") for f in files)
    again = materialize(df)
    assert set(again.inputFiles()).isdisjoint(files)


def test_local_scratch_folder_is_refused_on_a_cluster():
    check_reachable("/data/warehouse", "local[4]")
    check_reachable("hdfs://store/warehouse", "yarn")
    for folder in ("/data/warehouse", "file:/data/warehouse"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            check_reachable(folder, "yarn")


def test_discard_deletes_only_materialized_tables(spark, tmp_path):
    own = materialize(spark.range(3)).withColumn("more", F.lit(1))
    folder = _path(own.inputFiles()[0]).rsplit("/", 1)[0]
    spark.range(3).write.parquet(f"{tmp_path}/given")
    discard(own)
    discard(spark.read.parquet(f"{tmp_path}/given"))
    assert not os.path.exists(folder)
    assert spark.read.parquet(f"{tmp_path}/given").count() == 3


@pytest.mark.parametrize("full_tasks, parts", [(0, 1), (100, 100), (200, 200), (630, 200), (4000, 1000)])
def test_rows_are_dealt_to_few_tasks_with_bounded_parts(spark, full_tasks, parts):
    dealt = in_small_parts(spark.range(10), full_tasks * ROWS_IN_A_TASK, "id")
    assert dealt.rdd.getNumPartitions() == parts
