"""Held-out evaluation jobs: metrics, report, confusion matrix, calibration and decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.functions.decisions import SCENARIOS, TIERS, predicted_class
from formline.operators import metrics, split
from formline.operators.decisions import with_decisions
from formline.operators.matches import MATCH_KEY, classify_lines
from formline.plans.training import KEY
from formline.plans.workspace import Workspace
from formline.sources import tables

HELD_OUT_DECISION_COLUMNS = (
    *KEY, "actual", "prediction", "p_home", "p_draw", "p_away", "exp_home", "exp_away", "exp_total",
    "over_call", "tier", "scenario", "primary_pick", "secondary_pick",
)


def result_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and macro F1 per division and overall (division null)."""
    held = Workspace(spark, data_dir, "result_metrics").held_out_results
    return metrics.accuracy_and_f1(held, ["div"], rollup=True)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy, macro and weighted rows."""
    return metrics.classification_report(Workspace(spark, data_dir, "classification_report").held_out_results)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out matches by actual and predicted result, all nine cells."""
    return metrics.confusion_matrix(Workspace(spark, data_dir, "confusion_matrix").held_out_results)


def goal_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total-goals error and over/under accuracy, model and baseline, per division and overall."""
    ws = Workspace(spark, data_dir, "goal_metrics")
    over_major = split.majority_over(split.with_goal_labels(ws.train))
    return ws.held_out_goals.rollup("div").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("total_goals") - F.col("exp_total"))).alias("mae"),
        F.avg(F.when(F.col("over_call").cast("int") == F.col("over_2_5"), 1.0).otherwise(0.0)).alias("over_accuracy"),
        F.avg(F.when(F.col("over_2_5") == over_major, 1.0).otherwise(0.0)).alias("baseline_over_accuracy"),
    )


def decided(ws: Workspace) -> DataFrame:
    return with_decisions(ws.held_out).withColumn("prediction", F.col("predicted"))


def held_out_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decision engine's tier, scenario and picks for every held-out match."""
    return decided(Workspace(spark, data_dir, "held_out_decisions")).select(*HELD_OUT_DECISION_COLUMNS)


def _present(spark, name: str, values) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def tier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the predicted result within each confidence tier."""
    d = decided(Workspace(spark, data_dir, "tier_accuracy"))
    per = d.groupBy("tier").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(F.col("prediction") == F.col("actual")).alias("correct")
    )
    out = _present(spark, "tier", TIERS).join(per, "tier", "left")
    m = F.coalesce(F.col("matches"), F.lit(0)).cast("bigint")
    c = F.coalesce(F.col("correct"), F.lit(0)).cast("bigint")
    return out.select("tier", m.alias("matches"), c.alias("correct"),
                      F.try_divide(c.cast("double"), m.cast("double")).alias("accuracy"))


def recommendation_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the primary and secondary picks came true on held-out matches, per scenario."""
    d = decided(Workspace(spark, data_dir, "recommendation_hit_rates"))
    wanted = F.when(F.col("scenario").startswith("home"), "H").when(F.col("scenario").startswith("away"), "A").otherwise("D")
    secondary_hit = ((F.col("secondary_pick") == "Over 2.5 Goals") & (F.col("over_2_5") == 1)) | (
        (F.col("secondary_pick") == "Under 2.5 Goals") & (F.col("over_2_5") == 0)
    )
    per = d.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("actual") == wanted).alias("primary_hits"),
        F.count_if(secondary_hit).alias("secondary_hits"),
    )
    out = _present(spark, "scenario", SCENARIOS).join(per, "scenario", "left")
    return out.select("scenario", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                    for c in ("matches", "primary_hits", "secondary_hits")])


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outcome and probability tenth: mean predicted probability against observed frequency."""
    return metrics.probability_bands(Workspace(spark, data_dir, "probability_calibration").held_out_results)


def expected_goals_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per half-goal band of expected total: mean actual total and over 2.5 share."""
    return metrics.expected_goal_bands(Workspace(spark, data_dir, "expected_goals_calibration").held_out_goals)


ODDS = ("odds_away", "odds_draw", "odds_home")
IMPLIED = ("implied_away", "implied_draw", "implied_home")


def odds_implied_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result model's held-out probabilities beside those of the market's odds, per division and overall.

    The inverse odds add up to more than 1; dividing by their sum takes the bookmakers' margin out.
    """
    ws = Workspace(spark, data_dir, "odds_implied_baseline")
    lines = classify_lines(tables.match_feed(spark, data_dir, (*tables.FEED_MATCH_COLUMNS, *ODDS)), ws.season_files)
    latest = F.max_by(F.struct(*ODDS), F.when(F.col("reject_reason").isNull(), F.struct("loaded_at", "line_no")))
    odds = lines.groupBy(*MATCH_KEY).agg(latest.alias("o")).select(*MATCH_KEY, "o.*")
    held = ws.held_out_results.join(odds, list(MATCH_KEY), "left")
    usable = [F.coalesce((F.col(o) > 1) & (F.col(o) < float("inf")), F.lit(False)) for o in ODDS]
    held = held.withColumn("priced", usable[0] & usable[1] & usable[2])
    counts = held.rollup("div").agg(F.count(F.lit(1)).alias("rows"), F.count_if("priced").alias("priced"))
    priced = held.where("priced")
    total = sum((1 / F.col(o) for o in ODDS), F.lit(0.0))
    priced = priced.withColumns({i: 1 / F.col(o) / total for i, o in zip(IMPLIED, ODDS)})
    # Compared by the odds themselves, so that equal odds are ties.
    priced = priced.withColumn("odds_predicted", predicted_class(*(-F.col(o) for o in ODDS)))
    result = counts
    for name, predicted, given in (
        ("model", "predicted", metrics.given_to_actual()),
        ("odds", "odds_predicted", metrics.given_to_actual(*IMPLIED)),
    ):
        scores = metrics.accuracy_and_f1(priced, ["div"], rollup=True, predicted=predicted)
        loss = priced.rollup("div").agg(metrics.log_loss(given).alias(f"{name}_log_loss"))
        for part in (scores.select("div", F.col("accuracy").alias(f"{name}_accuracy"), F.col("macro_f1").alias(f"{name}_macro_f1")), loss):
            part = part.withColumnRenamed("div", "d")
            result = result.join(part, F.col("div").eqNullSafe(F.col("d")), "left").drop("d")
    # Without test rows there is no overall row either.
    return result.where("rows > 0").select(
        "div", "rows", "priced", "model_accuracy", "odds_accuracy", "model_macro_f1", "odds_macro_f1", "model_log_loss", "odds_log_loss"
    )
