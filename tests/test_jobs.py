"""Jobs write their outputs to new folders, never overwrite, and round-trip exactly."""

import os

import pytest

from sparkfold import jobs
from sparkfold.plans import dimensions, plays, retail, words
from sparkfold.sources import sinks
from tests.conftest import assert_rows_equal, folder, spark_rows


def test_word_count_lines_round_trip(spark, scratch_dir):
    tables = folder("sf0.001")
    path = jobs.run_job(spark, "word_count", tables, scratch_dir)
    back = sinks.read_lines(spark, path).selectExpr("key AS word", "CAST(value AS BIGINT) AS n")
    assert_rows_equal(spark_rows(back), spark_rows(words.word_count(spark, tables)))
    with pytest.raises(Exception):
        sinks.write_lines(words.word_count(spark, tables), ["word", "n"], path)


def test_top_words_k_argument(spark, scratch_dir):
    tables = folder("sf0.001")
    path = jobs.run_job(spark, "top_words", tables, scratch_dir, k="0")
    lines = [r.value for r in spark.read.text(path).collect()]
    assert len(lines) == 1
    with pytest.raises(SystemExit):
        jobs.parse_k("ten")


def test_plays_by_genre_reads_back_content_lines(spark, scratch_dir):
    tables = folder("odd")
    path = jobs.run_job(spark, "plays_by_content", tables, scratch_dir)
    assert_rows_equal(spark_rows(jobs.plays_by_genre_from_lines(spark, path)),
                      spark_rows(plays.plays_by_genre(spark, tables)))


def test_load_plays_writes_table_and_quarantine(spark, scratch_dir):
    tables = folder("odd")
    out = jobs.run_job(spark, "load_plays", tables, scratch_dir)
    kept = spark.read.parquet(f"{out}/table").count()
    rejected = spark.read.parquet(f"{out}/quarantine")
    total = spark.read.parquet(f"{tables}/plays.parquet").count()
    assert kept + rejected.count() == total
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= {
        "empty_user", "empty_content", "bad_duration", "bad_revenue"}


def test_profile_merge_is_idempotent_and_order_free(spark, scratch_dir):
    tables = folder("sf0.01")
    snaps = spark.read.parquet(f"{tables}/listener_profiles.parquet")
    want = spark_rows(dimensions.listener_profile_latest(spark, tables))
    table = os.path.join(scratch_dir, "profiles")
    newer, older = snaps.where("snapshot_date >= '2024-06-01'"), snaps.where("snapshot_date < '2024-06-01'")
    dimensions.merge_latest_profiles(spark, newer, table)
    dimensions.merge_latest_profiles(spark, older, table)
    assert_rows_equal(spark_rows(dimensions.read_profiles_table(spark, table)), want)
    dimensions.merge_latest_profiles(spark, snaps, table)
    assert_rows_equal(spark_rows(dimensions.read_profiles_table(spark, table)), want)


def test_every_report_has_a_job():
    import importlib
    import inspect
    names = {*jobs.JOBS, *jobs.STAGED_JOBS, *jobs.TABLE_REPORTS}
    for module in ("plays", "retail", "subscriptions", "taxi", "transit", "words", "tpch", "mart_exports",
                   "dimensions", "enriched", "charts", "search", "deliveries", "recommendations"):
        mod = importlib.import_module(f"sparkfold.plans.{module}")
        for name in dir(mod):
            fn = getattr(mod, name)
            if inspect.isfunction(fn) and getattr(fn, "__module__", "") == mod.__name__ and not name.startswith("_") \
                    and fn.__code__.co_varnames[:2] == ("spark", "folder"):
                assert name in names, name


def test_failed_job_leaves_no_output(spark, scratch_dir):
    from pyspark.sql import functions as F
    bad = spark.range(100).select(F.when(F.col("id") == 57, F.raise_error(F.lit("boom")))
                                  .otherwise(F.col("id")).alias("id"))
    target = os.path.join(scratch_dir, "report-1")
    with pytest.raises(Exception):
        sinks.write_table(bad, target)
    assert not os.path.exists(target)
    assert os.listdir(scratch_dir) == []
    sinks.write_table(spark.range(3), target)
    assert spark.read.parquet(target).count() == 3
    with pytest.raises(FileExistsError):
        sinks.write_table(spark.range(3), target)


def test_profile_merges_keep_the_latest_state(spark, scratch_dir):
    tables = folder("sf0.01")
    snaps = spark.read.parquet(f"{tables}/listener_profiles.parquet")
    table = os.path.join(scratch_dir, "profiles")
    for part in ("snapshot_date >= '2024-03-01'", "snapshot_date < '2024-03-01'", "snapshot_date < '2024-01-01'"):
        dimensions.merge_latest_profiles(spark, snaps.where(part), table)
    os.makedirs(os.path.join(table, "_state-000009.inprogress-1"))  # left by a merge that was stopped
    assert_rows_equal(spark_rows(dimensions.read_profiles_table(spark, table)),
                      spark_rows(dimensions.listener_profile_latest(spark, tables)))


def test_command_line_job(scratch_dir):
    import subprocess
    import sys
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    result = subprocess.run(
        [sys.executable, "-m", "sparkfold.jobs", "word_count", "--tables", folder("sf0.001"),
         "--out", scratch_dir, "--master", "local[2]"],
        cwd=root, capture_output=True, text=True, timeout=300)
    assert result.returncode == 0, result.stderr[-2000:]
    out = result.stdout.strip().splitlines()[-1]
    assert os.path.basename(out).startswith("word_count-")
    assert any(name.startswith("part-") for name in os.listdir(out))


def test_profile_history_is_corrected_by_late_snapshots(spark, scratch_dir):
    tables = folder("sf0.01")
    snaps = spark.read.parquet(f"{tables}/listener_profiles.parquet")
    table = os.path.join(scratch_dir, "history")
    for part in ("month(snapshot_date) % 2 = 0", "month(snapshot_date) % 2 = 1", "month(snapshot_date) = 3"):
        dimensions.merge_profile_history(spark, snaps.where(part), table)
    assert_rows_equal(spark_rows(dimensions.read_profile_history(spark, table)),
                      spark_rows(dimensions.listener_profile_history(spark, tables)))


def test_stopped_job_goes_on_from_its_first_stage(spark, scratch_dir, monkeypatch):
    tables, run = folder("odd"), os.path.join(scratch_dir, "plays_by_genre-1")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(jobs, "plays_by_genre_from_lines", stop)
        with pytest.raises(RuntimeError):
            jobs.run_job(spark, "plays_by_genre", tables, scratch_dir, resume=run)
    monkeypatch.setattr(plays, "plays_by_content", stop)  # the first stage must not run again
    assert jobs.run_job(spark, "plays_by_genre", tables, scratch_dir, resume=run) == run
    back = sinks.read_lines(spark, run).selectExpr("key AS genre", "CAST(value AS BIGINT) AS plays")
    assert_rows_equal(spark_rows(back), spark_rows(plays.plays_by_genre(spark, tables)))


def test_reports_from_raw_files(spark, scratch_dir):
    tables = folder("odd")
    texts, orders = os.path.join(scratch_dir, "texts"), os.path.join(scratch_dir, "orders")
    documents = spark.read.parquet(f"{tables}/documents.parquet").where("text is not null")
    documents.select("text").repartition(3).write.text(texts)
    path = jobs.run_job(spark, "word_count", None, scratch_dir, raw=texts)
    back = sinks.read_lines(spark, path).selectExpr("key AS word", "CAST(value AS BIGINT) AS n")
    assert_rows_equal(spark_rows(back), spark_rows(words.word_count(spark, tables)))

    lines = spark.read.parquet(f"{tables}/superstore.parquet").select(*retail.COLUMNS)
    titled = lines.withColumnRenamed("row_id", "Row ID").repartition(3)
    titled.write.csv(orders, header=True, escape='"', emptyValue="", lineSep="\n")
    with open(os.path.join(orders, "late.csv"), "w") as extra:  # made-up lines: one cut short, one without a number
        extra.write("1,2\n" + ",".join(["x"] * len(retail.COLUMNS)) + "\n")
    path = jobs.run_job(spark, "profit_by_customer", None, scratch_dir, raw=orders)
    back = sinks.read_lines(spark, f"{path}/report").selectExpr("key AS customer_id", "CAST(value AS DOUBLE) AS profit")
    loaded = retail.profit_by_customer_of(retail.superstore_table(lines))
    assert_rows_equal(spark_rows(back), spark_rows(loaded))
    assert spark.read.parquet(f"{path}/quarantine/lines").count() == 1
    assert spark.read.parquet(f"{path}/quarantine/numbers").count() == 1
    with pytest.raises(SystemExit):
        jobs.run_job(spark, "top_stations", None, scratch_dir, raw=orders)


def test_lines_keep_tabs_line_ends_and_backslashes(spark, scratch_dir):
    rows = [("a\tb", "x\ny"), ("\\t", "\\\\n\r"), ("\\", ""), ("plain", "text")]
    path = sinks.write_lines(spark.createDataFrame(rows, "key string, value string"), ["key", "value"], f"{scratch_dir}/kv")
    assert sorted(tuple(r) for r in sinks.read_lines(spark, path).collect()) == sorted(rows)


def test_table_reports_take_k(spark, scratch_dir):
    path = jobs.run_job(spark, "top_tracks", folder("sf0.001"), scratch_dir, "3")
    assert spark.read.parquet(path).count() == 3
