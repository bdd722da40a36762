import datetime as dt

from pyspark.sql import functions as F

from conftest import TWO_TEAM_HISTORY, match_table
from formline.operators import form
from formline.operators.ranking import global_positions
from formline.sources import feature_csv
from formline.sources.store import TableStore


def test_feature_csv_round_trip(spark):
    store = TableStore.for_job(spark, "test_csv")
    ft = form.FormBuild(match_table(spark, TWO_TEAM_HISTORY)).features
    # Invented names that exercise quoting, commas, accents and a trailing space.
    odd = ft.withColumn("home_team", F.concat(F.col("home_team"), F.lit(', "Ünïon" ')))
    path = store.new_path("features_csv")
    feature_csv.write(odd, path)
    back = feature_csv.read(spark, path)
    assert back.schema == odd.schema
    assert sorted(back.collect()) == sorted(odd.collect())


def test_csv_whole_numbers_with_trailing_zero(spark, tmp_path):
    header = ",".join(["source_file", "div", "match_date", "home_team", "away_team", "home_goals", "away_goals", "result",
                       "home_points_last_5", "away_points_last_5", "home_goals_for_last_5", "away_goals_for_last_5",
                       "home_goals_against_last_5", "away_goals_against_last_5", "home_home_points_last_5",
                       "away_away_points_last_5"])
    line = 'f.csv,D1,2023-08-12,"A, B",C,3,0,H,8.0,5.0,10,5,5.0,10,10,4.0'
    (tmp_path / "part-0.csv").write_text(header + "\n" + line + "\n", encoding="utf-8")
    r = feature_csv.read(spark, str(tmp_path)).first()
    assert r["match_date"] == dt.date(2023, 8, 12)
    assert r["home_team"] == "A, B"
    assert (r["home_points_last_5"], r["away_away_points_last_5"]) == (8, 4)


def test_store_versions_replace_without_deleting(spark):
    store = TableStore.for_job(spark, "test_store")
    store.publish(spark.range(3), "t")
    store.publish(spark.range(5), "t")
    assert len(store.versions("t")) == 2
    assert store.read("t").count() == 5


def test_global_positions(spark):
    store = TableStore.for_job(spark, "test_rank")
    names = ["b", "a", "Z", "é", "ab", "e", "B"]
    df = spark.createDataFrame([(n,) for n in names], "team string").repartition(3)
    got = {r["team"]: r["position"] for r in global_positions(df, "team", store, "order").collect()}
    expected = {n: i + 1 for i, n in enumerate(sorted(names))}
    assert got == expected
