"""Streaming jobs end equal to the batch results, however the rows arrive: in many files at once,
twice, late, and with restarts between arrivals."""

import os

import pytest
from compare import differences
from pyspark.sql import functions as F

from trainscope.operators import benchmarks, history
from trainscope.plans.analysis import Analysis
from trainscope.sources.store import read_store
from trainscope.streaming import live, tables


@pytest.fixture
def few_files(monkeypatch):
    """So many micro-batches that anything held for only a few of them is lost."""
    monkeypatch.setattr(live, "MAX_FILES_PER_TRIGGER", 6)


def land(df, work, files=1):
    df.repartition(files).write.mode("append").parquet(f"{work}/landing")


def run(start, work):
    start(f"{work}/landing", f"{work}/table", f"{work}/progress").awaitTermination()
    return f"{work}/table"


def test_live_curves_equal_batch(spark, data_dir, scratch):
    store = read_store(spark, f"{data_dir}/odd")
    work = os.path.join(scratch, "live-curves")
    for part in ("row_idx % 2 = 1", "row_idx % 2 = 0", "row_idx % 2 = 1"):
        land(store.epoch_logs.where(part), work)
        table = run(lambda *f: live.start_live_curves(spark, lambda: store, *f), work)
    want = history.curves(Analysis(store).history).toPandas()
    assert differences(live.read_appended(spark, table), want) == []


def with_tables(store, **changed):
    return store.__class__(**store.tables() | changed)


@pytest.mark.parametrize("last_rows", [True, False])
def test_curves_of_configs_written_after_their_rows(spark, data_dir, scratch, last_rows):
    """Configs appear after half the rows, and second configs of the same names later still; readers see
    the full table even when no rows follow."""
    store = read_store(spark, f"{data_dir}/odd")
    names = ["collection_id", "experiment_name"]
    first = store.run_configs.groupBy(*names).agg(F.min("config_id").alias("config_id"))
    some = store.run_configs.join(first.where("config_id % 2 = 0"), "config_id", "left_semi")
    stages = [
        with_tables(store, run_configs=store.run_configs.limit(0)),
        with_tables(store, run_configs=some),
        with_tables(store, run_configs=store.run_configs.join(first, "config_id", "left_semi")),
        store,
    ]
    # Every valid config gets a twin with the same name, registered last.
    twins = store.run_configs.withColumn("config_id", -F.col("config_id") - 1)
    stages.append(with_tables(store, run_configs=store.run_configs.unionByName(twins)))
    work = os.path.join(scratch, f"live-late-configs-{last_rows}")
    for n, now in enumerate(stages if last_rows else stages[:3]):
        land(store.epoch_logs.where(F.col("row_idx") % (5 if last_rows else 3) == n), work)
        table = run(lambda *f: live.start_live_curves(spark, lambda: now, *f), work)
        if n == 0:
            assert live.read_appended(spark, table).count() == 0
    want = history.curves(Analysis(stages[-1]).history)
    got = live.read_curves(spark, lambda: stages[-1], table)
    assert (live.read_appended(spark, table).count() == want.count()) is last_rows
    assert differences(got, want.toPandas()) == []


def test_a_batch_opens_only_its_own_days(spark, scratch):
    folder = os.path.join(scratch, "by-day")
    rows = spark.createDataFrame([(1, "2025-01-01"), (2, "2025-01-02"), (3, "none")], "file_id long, day string")
    for number in (0, 1, 1):
        tables.write_days(rows, folder, number)
    schema = rows.select("file_id").schema
    assert tables.read_days(spark, folder, schema).count() == 6
    some = tables.read_days(spark, folder, schema, ["2025-01-02", "none", "2030-01-01"])
    assert sorted(map(tuple, some.collect())) == [(2, "2025-01-02", 0), (2, "2025-01-02", 1), (3, "none", 0), (3, "none", 1)]
    assert all("day=2025-01-01" not in file for file in some.inputFiles())


def test_best_checkpoint_table_has_one_row_per_file_after_every_batch(spark, data_dir, scratch):
    store = read_store(spark, f"{data_dir}/odd")
    work = os.path.join(scratch, "live-best")
    for part in ("row_idx > 20", "row_idx <= 20", "row_idx > 20"):
        land(store.epoch_logs.where(part), work)
        table = run(lambda *f: live.start_live_best_checkpoint(spark, lambda: store, *f), work)
        stored = tables.read_keyed(spark, table, "file_id bigint")
        assert stored.count() == stored.distinct().count() > 0
    best = live.read_best_checkpoint(spark, lambda: store, table)
    assert differences(best, Analysis(store).best_checkpoint.toPandas()) == []


def test_latest_benchmarks_table_has_one_row_per_model_after_every_batch(spark, data_dir, scratch, few_files):
    rows = spark.read.parquet(f"{data_dir}/odd/benchmark_rows.parquet")
    work = os.path.join(scratch, "live-latest")
    # Later lines of a file arrive first, and the first arrival lands twice.
    for part in ("row_idx >= 2", "row_idx < 2", "row_idx >= 2"):
        land(rows.where(part), work, files=8)
        table = run(lambda *f: live.start_latest_benchmarks(spark, *f), work)
        got = live.read_latest_benchmarks(spark, table)
        assert got.count() == got.select("collection_id", "model").distinct().count() > 0
    want = benchmarks.latest_benchmark(rows).select(*got.columns)
    assert differences(got, want.toPandas()) == []


def test_replayed_batch_changes_nothing(spark, data_dir, scratch):
    table = os.path.join(scratch, "replayed")
    schema = "k int, v int"

    def fold(df):
        return df.groupBy("k").agg(F.max("v").alias("v"))

    for number, rows in [(0, [(1, 5), (2, 1)]), (1, [(1, 3), (3, 3)]), (1, [(1, 3), (3, 3)]), (2, [(2, 9)])]:
        tables.merge_batch(spark.createDataFrame(rows, schema), table, number, ["k"], fold)
    assert sorted(map(tuple, tables.read_keyed(spark, table, schema).collect())) == [(1, 5), (2, 9), (3, 3)]


def test_days_get_as_many_files_as_their_rows_need(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_IN_A_FILE", 50)
    rows = spark.range(200).selectExpr("id AS file_id", "if(id < 150, 'a', 'b') AS day", "id % 7 AS epoch")
    folder = f"{scratch}/days"
    tables.write_days(rows.repartition(8), folder, 3, {"a": 150, "b": 50})
    stored = spark.read.parquet(folder)
    files = stored.select("day", F.input_file_name().alias("file")).distinct().groupBy("day").count()
    assert stored.count() == 200 and {r["batch"] for r in stored.select("batch").distinct().collect()} == {3}
    assert all(r["count"] <= {"a": 4, "b": 2}[r["day"]] for r in files.collect())
