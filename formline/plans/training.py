"""Model jobs: scaling statistics, fits, held-out predictions, saving and reloading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.config import FEATURES
from formline.operators import metrics, models, split
from formline.plans.workspace import Workspace

KEY = ("source_file", "home_team", "away_team")

RESULT_PREDICTION_COLUMNS = (*KEY, "match_date", "actual", "predicted", "p_away", "p_draw", "p_home")
GOAL_PREDICTION_COLUMNS = (
    *KEY, "match_date", "home_goals", "away_goals", "total_goals", "over_2_5",
    "exp_home", "exp_away", "exp_total", "over_call",
)
SAMPLE_COLUMNS = (
    *KEY, "match_date", "actual", "predicted", "p_away", "p_draw", "p_home",
    "home_goals", "away_goals", "exp_home", "exp_away", "exp_total", "over_call",
)


def feature_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean, population deviation and scale of the eight form features."""
    ws = Workspace(spark, data_dir, "feature_scaler_stats")
    return split.scaler_table(spark, ws.scaler)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training and test row with z1..z8 from the training statistics."""
    ws = Workspace(spark, data_dir, "standardized_features")
    z = split.standardized(ws.labelled, ws.scaler)
    return z.select(*KEY, "split", *[f"z{i + 1}" for i in range(len(FEATURES))])


def result_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the fitted result model, per class and term."""
    ws = Workspace(spark, data_dir, "result_model_coefficients")
    rows = models.result_coefficients(ws.result_model)
    return spark.createDataFrame(rows, "class string, term string, coefficient double")


def goal_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the fitted home and away goal models, per side and term."""
    ws = Workspace(spark, data_dir, "goal_model_coefficients")
    rows = models.goal_coefficients(ws.goal_model)
    return spark.createDataFrame(rows, "side string, term string, coefficient double")


def baselines(ws: Workspace) -> DataFrame:
    train = split.with_goal_labels(ws.train)
    test = split.with_goal_labels(ws.test)
    result_major = split.majority(train, "result")
    over_major = split.majority_over(train)
    res = metrics.accuracy_and_f1(test.withColumn("predicted", F.lit(result_major)), actual="result")
    over = test.agg(F.avg(F.when(F.col("over_2_5") == over_major, 1.0).otherwise(0.0)).alias("accuracy"))
    return res.select(
        F.lit("result").alias("target"), F.lit(result_major).alias("majority"), "accuracy", "macro_f1"
    ).unionByName(
        over.select(
            F.lit("over_2_5").alias("target"), F.lit(str(over_major)).alias("majority"), "accuracy",
            F.lit(None).cast("double").alias("macro_f1"),
        )
    )


def majority_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of always predicting the training majority result and over/under label."""
    return baselines(Workspace(spark, data_dir, "majority_baselines"))


def result_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every held-out match scored by the result model."""
    ws = Workspace(spark, data_dir, "result_predictions")
    return ws.held_out_results.select(*RESULT_PREDICTION_COLUMNS)


def goal_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every held-out match scored by the goal models."""
    ws = Workspace(spark, data_dir, "goal_predictions")
    return ws.held_out_goals.select(*GOAL_PREDICTION_COLUMNS)


def first_held_out(ws: Workspace) -> DataFrame:
    """The first test row by date, then file, then teams, scored by both models."""
    first = ws.test.orderBy("match_date", *KEY).limit(1)
    return ws.score(split.with_goal_labels(first)).withColumn("actual", F.col("result")).select(*SAMPLE_COLUMNS)


def sample_held_out_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first held-out match with its outcome, prediction, probabilities and expected score."""
    return first_held_out(Workspace(spark, data_dir, "sample_held_out_match"))


RELOAD_COLUMNS = (*RESULT_PREDICTION_COLUMNS, "exp_home", "exp_away", "exp_total")


def model_save_reload(spark: SparkSession, data_dir: str, tolerance: float = 1e-12) -> DataFrame:
    """Save both models with their scaling, reload them in a fresh session and rescore.

    Raises if any reloaded score differs from the pre-save score by more than
    ``tolerance`` (relative).
    """
    ws = Workspace(spark, data_dir, "model_save_reload", rebuild=("result_model", "goal_model"))
    before = models.score_goals(ws.fitted_goal_model, models.score_results(ws.fitted_result_model, ws.test))
    before = ws.store.publish_and_read(before.withColumn("actual", F.col("result")).select(*RELOAD_COLUMNS), "fitted_scores")
    fresh = spark.newSession()
    result_model = models.load(ws.result_model_path)
    goal_model = models.load(ws.goal_model_path)
    test = fresh.read.parquet(ws.kept.current_path("feature_table"))
    test = split.labelled_rows(test, ws.split_date).filter(F.col("split") == "test")
    after = models.score_goals(goal_model, models.score_results(result_model, test))
    after = after.withColumn("actual", F.col("result")).select(*RELOAD_COLUMNS)
    after = ws.store.publish_and_read(after, "reloaded_scores")
    nums = ("p_away", "p_draw", "p_home", "exp_home", "exp_away", "exp_total")
    b = before.select(*KEY, *[F.col(c).alias(f"b_{c}") for c in nums], F.col("predicted").alias("b_predicted"))
    joined = after.join(b, [after[k].eqNullSafe(b[k]) for k in KEY], "full_outer")
    rel = [F.abs(F.col(c) - F.col(f"b_{c}")) / F.greatest(F.abs(F.col(f"b_{c}")), F.lit(1e-300)) for c in nums]
    check = joined.agg(
        F.count_if(F.col("p_away").isNull() | F.col("b_p_away").isNull()).alias("unmatched"),
        F.max(F.greatest(*rel)).alias("worst"),
        F.count_if(~F.col("predicted").eqNullSafe(F.col("b_predicted"))).alias("changed"),
    ).first()
    if check["unmatched"] or check["changed"] or (check["worst"] or 0.0) > tolerance:
        raise AssertionError(f"reloaded models score differently: {check.asDict()}")
    return after


def result_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the result model end to end from the stored feature table.

    Publishes the saved model, the classification report, the confusion
    matrix and the sample held-out match; returns baseline and model metrics.
    """
    ws = Workspace(spark, data_dir, "result_model_training", rebuild=("result_model", "held_out_results"))
    ws.fit_models()
    held = ws.held_out_results
    ws.store.publish(metrics.classification_report(held), "classification_report")
    ws.store.publish(metrics.confusion_matrix(held), "confusion_matrix")
    ws.store.publish(first_held_out(ws), "sample_held_out_match")
    counts = ws.labelled.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"), F.count_if(F.col("split") == "test").alias("test_rows")
    ).first()
    base = baselines(ws).filter(F.col("target") == "result").select(F.lit("baseline").alias("model"), "accuracy", "macro_f1")
    model = metrics.accuracy_and_f1(held).select(F.lit("logistic").alias("model"), "accuracy", "macro_f1")
    return base.unionByName(model).select(
        "*",
        F.lit(counts["train_rows"]).cast("bigint").alias("train_rows"),
        F.lit(counts["test_rows"]).cast("bigint").alias("test_rows"),
    )


def goal_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the goal models end to end from the stored feature table."""
    ws = Workspace(spark, data_dir, "goal_model_training", rebuild=("goal_model", "held_out_goals"))
    ws.fit_models()
    held = ws.held_out_goals
    ws.store.publish(first_held_out(ws), "sample_held_out_match")
    over_major = split.majority_over(split.with_goal_labels(ws.train))
    train_rows = ws.train_summary["n"]
    return held.agg(
        F.avg(F.abs(F.col("total_goals") - F.col("exp_total"))).alias("mae"),
        F.avg(F.when(F.col("over_call").cast("int") == F.col("over_2_5"), 1.0).otherwise(0.0)).alias("over_accuracy"),
        F.avg(F.when(F.col("over_2_5") == over_major, 1.0).otherwise(0.0)).alias("baseline_over_accuracy"),
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
    )


def result_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out result predictions of the scaled logistic model, for a quality check against the baseline."""
    ws = Workspace(spark, data_dir, "result_model_quality")
    return ws.held_out_results.select(*KEY, "predicted", "p_away", "p_draw", "p_home")


def goal_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out expected totals of the Poisson goal models, for a check against a constant prediction."""
    ws = Workspace(spark, data_dir, "goal_model_quality")
    return ws.held_out_goals.select(*KEY, "exp_total")


def btts_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the both-teams-to-score model, and predict every held-out match."""
    ws = Workspace(spark, data_dir, "btts_model_training", rebuild=("both_score_model",))
    scored = models.score_both_score(ws.both_score_model, split.with_goal_labels(ws.test))
    return scored.select(*KEY, "match_date", "p_btts", "btts_call", "btts")
