"""Plan shape checks and leakage properties."""

import re

from pyspark.sql import functions as F

from conftest import TWO_TEAM_HISTORY, match_table
from formline.operators import form, matches, split
from formline.operators.shares import tasks_for
from formline.sources import tables

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_is_jvm_only_and_windows_are_partitioned(spark, data_root):
    d = f"{data_root}/sf0.001"
    table, _ = matches.build_match_table(tables.match_feed(spark, d), tables.season_files(spark, d))
    text = plan_text(form.FormBuild(table).features)
    assert not any(node in text for node in PYTHON_NODES)
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", text)
    assert windows and all(spec.strip() for spec in windows)


def test_rows_travel_by_team_or_by_season_file(spark, data_root):
    d = f"{data_root}/sf0.001"
    versions = matches.latest_versions(matches.classify_lines(tables.match_feed(spark, d), tables.season_files(spark, d)))
    table = match_table(spark, TWO_TEAM_HISTORY)
    build = form.FormBuild(table)
    for df, keys in ((versions, ["source_file"]), (build.collisions, ["team"]), (form.form_by_match(form.rolling_form(form.team_rows(table))), ["source_file", "team"])):
        shuffled_by = re.findall(r"hashpartitioning\((.*?), \d+\)", plan_text(df))
        assert sorted(re.sub(r"#\d+", "", key) for key in shuffled_by) == keys


def test_small_compressed_partitions_are_not_merged(spark):
    tasks = tasks_for(spark.range(1000), rows_per_task=100)
    build = form.FormBuild(match_table(spark, TWO_TEAM_HISTORY), tasks=tasks)
    assert tasks == 11
    for df in (build.collisions, build.form_rows, build.by_match, form.form_as_of(build.team_rows, "2023-08-01", tasks=tasks)):
        assert df.rdd.getNumPartitions() == tasks


def test_latest_snapshots_sort_no_rows(spark):
    features = form.FormBuild(match_table(spark, TWO_TEAM_HISTORY)).features.localCheckpoint()
    assert "Sort" not in plan_text(form.latest_venue_snapshots(features))


def test_few_date_collisions_leave_matches_in_place(spark):
    table = match_table(spark, TWO_TEAM_HISTORY)
    collisions = spark.createDataFrame([("X", TWO_TEAM_HISTORY[0][0])], "team string, day string").selectExpr("team", "date(day) match_date")
    few, many = form.flag_collisions(table, collisions), form.flag_collisions(table, collisions, row_limit=0)
    assert plan_text(few).count("BroadcastHashJoin") == 2
    assert few.where("collides").count() == 1
    assert sorted(few.select(table.columns).collect()) == sorted(many.select(table.columns).collect())


def test_feed_scan_reads_only_needed_columns(spark, data_root):
    d = f"{data_root}/sf0.001"
    table, _ = matches.build_match_table(tables.match_feed(spark, d), tables.season_files(spark, d))
    text = plan_text(table)
    assert "extra_fields" not in text and "referee" not in text
    # Header lookups are broadcast after their size check, not shuffled with the feed.
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_watermark_filter_reaches_the_scan(spark, data_root):
    feed = tables.match_feed(spark, f"{data_root}/sf0.001")
    df = feed.filter(F.col("loaded_at") > F.lit("2020-01-01 00:00:00").cast("timestamp_ntz"))
    assert "GreaterThan(loaded_at" in plan_text(df)


def test_test_rows_never_change_training_statistics(spark):
    rows = list(TWO_TEAM_HISTORY) + [("2023-08-19", "Y", "X", 0, 0, "D"), ("2023-08-26", "X", "Y", 1, 0, "H")]
    altered = list(rows)
    altered[-1] = ("2023-08-26", "X", "Y", 9, 9, "D")
    altered[-2] = ("2023-08-19", "Y", "X", 5, 0, "H")

    def train_stats(hist):
        lab = split.labelled_rows(form.FormBuild(match_table(spark, hist)).features)
        return split.scaler_stats(lab.filter(F.col("split") == "train"))

    assert train_stats(rows) == train_stats(altered)
