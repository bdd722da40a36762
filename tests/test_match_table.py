import datetime as dt

from pyspark.sql import functions as F

from formline.operators import matches
from formline.sources.tables import FEED_MATCH_COLUMNS

FULL = ["Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR", "Referee"]
RES = ["Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "Res"]
FEED_SCHEMA = (
    "source_file string, line_no int, delivery_id bigint, loaded_at timestamp_ntz, div string, date_raw string, "
    "home_team string, away_team string, home_goals int, away_goals int, result string"
)
F1 = "T1-000001_2020_2021.csv"


def t(day):
    return dt.datetime(2021, 3, day, 6, 0)


def feed_and_deliveries(spark):
    # Deliveries of one invented season file; line contents are made up for the test.
    lines = [
        (F1, 1, 1, t(1), "T1-000001", "01/02/21", "A", "B", None, None, None),
        (F1, 2, 1, t(1), "T1-000001", "02/02/2021", "C", "D", 1, 0, "H"),
        (F1, 3, 1, t(1), "T1-000001", "31/02/2021", "E", "F", 1, 1, "D"),
        (F1, 4, 1, t(1), "T1-000001", "", "G", "H", 2, 2, "D"),
        (F1, 5, 1, t(1), "T1-000001", "03/02/2021", None, "J", 0, 1, "A"),
        (F1, 1, 2, t(2), "T1-000001", "01/02/21", "A", "B", 2, 1, "H"),
        (F1, 2, 2, t(2), "T1-000001", "02/02/2021", "C", "D", 1, 1, "D"),
        (F1, 2, 2, t(2), "T1-000001", "02/02/2021", "C", "D", 1, 1, "D"),
        (F1, 1, 3, t(3), "T1-000001", "01/02/21", "A", "B", 3, 3, None),
        (F1, 1, 4, t(4), "T1-000001", "05/02/2021", "K", "L", 0, 0, "D"),
        (F1, 1, 5, t(5), "T1-000001", "12/02/2021", "K", "L", None, None, None),
        (F1, 2, 5, t(5), "T1-000001", "04/02/2021", "M", "N", 0, 0, "d"),
    ]
    deliveries = [
        (1, F1, FULL), (2, F1, FULL), (3, F1, RES), (4, F1, list(reversed(FULL))), (5, F1, FULL),
    ]
    feed = spark.createDataFrame(lines, FEED_SCHEMA)
    sf = spark.createDataFrame(deliveries, "delivery_id bigint, file_name string, header_columns array<string>")
    return feed, sf


def test_header_check(spark):
    _, sf = feed_and_deliveries(spark)
    rows = {r["delivery_id"]: (r["missing_columns"], r["accepted"]) for r in matches.header_check(sf).collect()}
    assert rows[1] == ([], True)
    assert rows[3] == (["FTR"], False)
    assert rows[4] == ([], True)


def test_match_table_versions_and_quarantine(spark):
    feed, sf = feed_and_deliveries(spark)
    assert tuple(feed.columns) == FEED_MATCH_COLUMNS
    table, q = matches.build_match_table(feed, sf)
    got = {(r["home_team"], r["away_team"]): r for r in table.collect()}
    assert set(got) == {("A", "B"), ("C", "D"), ("G", "H"), (None, "J"), ("M", "N")}
    assert (got[("A", "B")]["home_goals"], got[("A", "B")]["result"]) == (2, "H")
    assert got[("A", "B")]["match_date"] == dt.date(2021, 2, 1)
    assert (got[("C", "D")]["home_goals"], got[("C", "D")]["away_goals"]) == (1, 1)
    assert got[("G", "H")]["match_date"] is None
    assert got[("M", "N")]["result"] == "d"
    assert got[("A", "B")]["season"] == "2020_2021"
    quarantined = {(r["delivery_id"], r["line_no"]): r["reason"] for r in q.collect()}
    assert quarantined == {(1, 3): "bad_date", (3, 1): "missing_column"}


def test_corrections_issues_and_upcoming(spark):
    feed, sf = feed_and_deliveries(spark)
    classified = matches.classify_lines(feed, sf)
    acc = matches.accepted_lines(classified)
    corr = matches.score_corrections(acc).collect()
    assert [(r["home_team"], r["first_home_goals"], r["first_away_goals"], r["final_home_goals"],
             r["final_away_goals"], r["versions"]) for r in corr] == [("C", 1, 0, 1, 1, 2)]
    versions = matches.latest_versions(acc)
    up = matches.upcoming_matches(versions).collect()
    assert [(r["home_team"], r["match_date"]) for r in up] == [("K", dt.date(2021, 2, 12))]
    table = matches.match_table_from_versions(versions)
    issues = {(r["home_team"], r["issue"]) for r in matches.result_code_issues(table).collect()}
    assert issues == {("M", "unknown_code")}


def test_contradicting_result_is_reported(spark):
    rows = [("f.csv", "X", "Y", 2, 0, "A"), ("f.csv", "X", "Z", 1, 1, "D"), ("f.csv", "Y", "Z", 0, 1, "h")]
    df = spark.createDataFrame(rows, "source_file string, home_team string, away_team string, home_goals int, away_goals int, result string")
    got = {(r["away_team"], r["issue"]) for r in matches.result_code_issues(df).collect()}
    assert got == {("Y", "contradicts_score"), ("Z", "unknown_code")}


def test_delivery_reconciliation(spark):
    feed, _ = feed_and_deliveries(spark)
    sf = spark.createDataFrame([(1, 5), (2, 2), (3, None), (5, 3), (9, 0)], "delivery_id bigint, declared_rows int")
    got = {r["delivery_id"]: (r["loaded_rows"], r["distinct_lines"], r["status"])
           for r in matches.delivery_reconciliation(feed, sf).collect()}
    assert got == {1: (5, 5, "ok"), 2: (3, 2, "repeated"), 3: (1, 1, "undeclared"), 5: (2, 2, "mismatch"), 9: (0, 0, "ok")}
