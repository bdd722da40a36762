"""Model comparisons and projections against values worked out in plain Python from the jobs they build on."""

import math

import pytest
from pyspark.sql import functions as F

from formline.config import FEATURES
from formline.operators import form, split
from formline.plans import evaluation, training
from formline.plans.workspace import Workspace


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.001"


def test_forms_by_window_equal_one_form_at_a_time(spark, data):
    rows = Workspace(spark, data, "test").form.team_rows
    together = form.forms_by_window(rows, (3, 5)).select("source_file", "home_team", "away_team", F.inline("forms"))
    for n in (3, 5):
        columns = ("source_file", "home_team", "away_team", *FEATURES)
        alone = form.form_by_match(form.rolling_form(rows, n)).select(*columns)
        assert together.where(F.col("n") == n).select(*columns).exceptAll(alone).count() == 0
        assert alone.count() == together.where(F.col("n") == n).count() > 1000


def test_both_teams_to_score_beats_the_training_share(spark, data_root):
    found = training.btts_model_training(spark, f"{data_root}/sf0.01").collect()
    train = split.with_goal_labels(Workspace(spark, f"{data_root}/sf0.01", "test").train)
    share = train.agg(F.avg("btts")).first()[0]

    def loss(p):
        return sum(-math.log(max(p(r) if r.btts else 1 - p(r), 1e-15)) for r in found) / len(found)

    assert loss(lambda r: r.p_btts) < 0.995 * loss(lambda r: share)
    assert all(r.btts_call == (r.p_btts > 0.5) for r in found)


def test_odds_are_judged_on_priced_matches(spark, data):
    found = {r["div"]: r for r in evaluation.odds_implied_baseline(spark, data).collect()}
    predictions = training.result_predictions(spark, data).collect()
    feed = spark.read.parquet(f"{data}/match_feed.parquet").where("home_goals is not null").collect()
    latest = {}
    for line in sorted(feed, key=lambda r: (r.loaded_at, r.line_no)):
        latest[line.source_file, line.home_team, line.away_team] = line
    losses, model, hits = [], [], 0
    for p in predictions:
        line = latest[p.source_file, p.home_team, p.away_team]
        odds = {"A": line.odds_away, "D": line.odds_draw, "H": line.odds_home}
        if any(o is None or not 1 < o < math.inf for o in odds.values()):
            continue
        losses.append(-math.log(1 / odds[p.actual] / sum(1 / o for o in odds.values())))
        model.append(-math.log({"A": p.p_away, "D": p.p_draw, "H": p.p_home}[p.actual]))
        hits += min(odds, key=odds.get) == p.actual
    total = found[None]
    assert (total.rows, total.priced) == (len(predictions), len(losses))
    assert total.rows == sum(r.rows for d, r in found.items() if d)
    assert total.odds_log_loss == pytest.approx(sum(losses) / len(losses))
    assert total.model_log_loss == pytest.approx(sum(model) / len(model))
    assert total.odds_accuracy == pytest.approx(hits / len(losses))
