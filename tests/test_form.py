import datetime as dt

from pyspark.sql import functions as F

from conftest import TWO_TEAM_HISTORY, match_table
from formline.config import FEATURES
from formline.operators import form


def features_by_date(spark, rows):
    ft = form.FormBuild(match_table(spark, rows)).features
    return {str(r["match_date"]): [r[f] for f in FEATURES] for r in ft.collect()}


def test_two_team_history(spark):
    got = features_by_date(spark, TWO_TEAM_HISTORY)
    assert got == {
        "2023-07-29": [8, 5, 10, 5, 5, 10, 10, 4],
        "2023-08-01": [7, 7, 7, 10, 10, 7, 8, 5],
        "2023-08-12": [7, 7, 9, 6, 6, 9, 7, 7],
    }


def test_unfinished_match_is_not_history(spark):
    rows = [r for i, r in enumerate(TWO_TEAM_HISTORY) if i != 5]
    got = features_by_date(spark, rows)
    assert set(got) == {"2023-07-29", "2023-08-12"}
    assert got["2023-07-29"] == [10, 4, 11, 5, 5, 11, 10, 4]


def test_unknown_result_code_nulls_its_windows(spark):
    rows = list(TWO_TEAM_HISTORY)
    rows[5] = rows[5][:5] + ("Z",)
    got = features_by_date(spark, rows)
    assert got == {"2023-08-12": [7, 7, 9, 6, 6, 9, 7, 7]}


def test_changing_a_score_never_changes_its_own_or_earlier_features(spark):
    rows = list(TWO_TEAM_HISTORY)
    rows[12] = ("2023-08-12", "X", "Y", 0, 5, "H")
    assert features_by_date(spark, rows) == features_by_date(spark, TWO_TEAM_HISTORY)


def test_order_and_partitioning_do_not_matter(spark):
    a = form.FormBuild(match_table(spark, TWO_TEAM_HISTORY)).features.drop("source_file")
    b = form.FormBuild(match_table(spark, list(reversed(TWO_TEAM_HISTORY))).repartition(5)).features
    assert sorted(a.collect()) == sorted(b.drop("source_file").collect())


def test_collisions_exclude_both_matches_and_are_reported(spark):
    rows = list(TWO_TEAM_HISTORY) + [("2023-08-12", "X", "Z", 1, 0, "H")]
    fb = form.FormBuild(match_table(spark, rows))
    coll = [(r["team"], str(r["match_date"]), r["match_count"]) for r in fb.collisions.collect()]
    assert coll == [("X", "2023-08-12", 2)]
    dates = {str(r["match_date"]) for r in fb.features.collect()}
    assert dates == {"2023-07-29", "2023-08-01"}
    reasons = {(r["away_team"], r["reason"]) for r in fb.drop_reasons().collect() if str(r["match_date"]) == "2023-08-12"}
    assert reasons == {("Y", "collision"), ("Z", "collision")}


def test_drop_reasons(spark):
    rows = list(TWO_TEAM_HISTORY) + [(None, "X", "Y", 1, 1, "D"), ("2023-09-01", None, "Y", 0, 0, "D")]
    fb = form.FormBuild(match_table(spark, rows))
    reasons = {(str(r["match_date"]), r["reason"]) for r in fb.drop_reasons().collect()}
    assert ("None", "null_date") in reasons
    assert ("2023-09-01", "null_team") in reasons
    assert ("2023-05-20", "home_history") in reasons
    # Match 10 (Y at home): Y has five earlier rows but only four earlier home rows.
    assert ("2023-07-22", "home_history") in reasons
    assert not any(d in ("2023-07-29", "2023-08-01", "2023-08-12") for d, _ in reasons)


def test_drop_reasons_regroup_only_sides_without_form(spark, monkeypatch):
    monkeypatch.setattr(form, "form_by_match", None)
    assert form.FormBuild(match_table(spark, TWO_TEAM_HISTORY)).drop_reasons().count() == 10


def test_features_regroup_only_sides_with_form(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(form, "sent_packed", lambda rows, columns, send: sent.append(rows) or send(rows))
    assert form.FormBuild(match_table(spark, TWO_TEAM_HISTORY)).features.count() == 3
    assert sent[0].count() < 2 * len(TWO_TEAM_HISTORY) - 10


def test_team_rows_points(spark):
    rows = form.team_rows(match_table(spark, [("2023-01-01", "X", "Y", 2, 1, "H"), ("2023-01-02", "Y", None, 0, 0, "D"),
                                               ("2023-01-03", "X", "Y", 0, 0, " H")]))
    got = sorted((r["team"], str(r["match_date"]), r["is_home"], r["goals_for"], r["points"]) for r in rows.collect())
    assert got == [
        ("X", "2023-01-01", 1, 2, 3), ("X", "2023-01-03", 1, 0, None),
        ("Y", "2023-01-01", 0, 1, 0), ("Y", "2023-01-02", 1, 0, 1), ("Y", "2023-01-03", 0, 0, None),
    ]


def test_latest_snapshots_are_stale_pre_match_form(spark):
    ft = form.FormBuild(match_table(spark, TWO_TEAM_HISTORY)).features
    snaps = {(r["team"], r["side"]): r for r in form.latest_venue_snapshots(ft).collect()}
    y_home = snaps[("Y", "home")]
    assert y_home["snapshot_date"] == dt.date(2023, 8, 1)
    assert (y_home["points_last_5"], y_home["goals_for_last_5"], y_home["goals_against_last_5"],
            y_home["venue_points_last_5"]) == (7, 7, 10, 8)
    x_away = snaps[("X", "away")]
    assert (x_away["points_last_5"], x_away["goals_for_last_5"], x_away["goals_against_last_5"],
            x_away["venue_points_last_5"]) == (7, 10, 7, 5)


def test_form_as_of(spark):
    rows = form.team_rows(match_table(spark, TWO_TEAM_HISTORY))
    got = {r["team"]: r for r in form.form_as_of(rows, dt.date(2023, 8, 13)).collect()}
    x = got["X"]
    assert x["last_match"] == dt.date(2023, 8, 12)
    # X's latest five: won at home, lost away, lost at home, drew away, won at home.
    assert x["points_last_5"] == 3 + 0 + 0 + 1 + 3
    # Home rows: matches 5, 7, 9, 11, 13 -> H, D, H, A, H.
    assert x["home_points_last_5"] == 3 + 1 + 3 + 0 + 3
    early = {r["team"]: r for r in form.form_as_of(rows, dt.date(2023, 6, 1)).collect()}
    assert early["X"]["points_last_5"] is None
