"""Chronological split, goal labels, standardisation statistics and baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.config import FEATURES, RESULT_CLASSES, SPLIT_DATE
from formline.functions.football import both_teams_scored, is_known_result, over_line, total_goals


def labelled_rows(features: DataFrame, split_date=SPLIT_DATE) -> DataFrame:
    """Feature rows with a known result, with ``split`` 'train' before ``split_date`` and 'test' from it."""
    split = F.when(F.col("match_date") < F.lit(split_date), F.lit("train")).otherwise(F.lit("test"))
    return features.filter(is_known_result(F.col("result"))).withColumn("split", split)


def with_goal_labels(df: DataFrame) -> DataFrame:
    t = total_goals(F.col("home_goals"), F.col("away_goals"))
    return df.withColumns(
        {
            "total_goals": t,
            "over_2_5": over_line(t),
            "btts": both_teams_scored(F.col("home_goals"), F.col("away_goals")),
        }
    )


def split_counts(labelled: DataFrame) -> DataFrame:
    """Rows per split and result, every combination present."""
    grid = labelled.sparkSession.createDataFrame(
        [(s, r) for s in ("train", "test") for r in RESULT_CLASSES], "split string, result string"
    )
    counts = labelled.groupBy("split", "result").agg(F.count(F.lit(1)).alias("rows"))
    return grid.join(counts, ["split", "result"], "left").select(
        "split", "result", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def scaler_stats(train: DataFrame, features=FEATURES) -> list[tuple[float, float]]:
    """Training mean and population deviation of each feature, in one aggregate pass.

    Only these 2 x 8 numbers reach the driver.  Rows with a null feature
    never occur in the feature table.
    """
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m_{f}"), F.stddev_pop(x).alias(f"s_{f}")]
    row = train.agg(F.count(F.lit(1)).alias("n"), *aggs).first()
    if not row["n"]:
        raise ValueError("no training rows: cannot compute scaling statistics")
    return [(float(row[f"m_{f}"]), float(row[f"s_{f}"])) for f in features]


def scale_of(sd: float) -> float:
    """Divisor for standardisation: the deviation, or 1 for a constant feature."""
    return sd if sd != 0.0 else 1.0


def scaler_table(spark, stats, features=FEATURES) -> DataFrame:
    rows = [(i + 1, f, m, s, scale_of(s)) for i, (f, (m, s)) in enumerate(zip(features, stats))]
    return spark.createDataFrame(rows, "position int, feature string, mean double, sd double, scale double")


def standardized(df: DataFrame, stats, features=FEATURES, prefix: str = "z") -> DataFrame:
    """Add z1..z8: (feature - training mean) / scale, constants inlined into the plan."""
    cols = {
        f"{prefix}{i + 1}": (F.col(f).cast("double") - F.lit(m)) / F.lit(scale_of(s))
        for i, (f, (m, s)) in enumerate(zip(features, stats))
    }
    return df.withColumns(cols)


def majority(train: DataFrame, col: str) -> str | None:
    """Most frequent training value; ties go to the smallest value."""
    row = train.agg(F.mode(F.col(col).cast("string"), True).alias("m")).first()
    return row["m"]


def majority_over(train: DataFrame) -> int:
    """Most frequent training over 2.5 label; a tie goes to 0."""
    row = train.agg(F.sum("over_2_5").alias("over"), F.count(F.lit(1)).alias("n")).first()
    return 1 if row["n"] and row["over"] * 2 > row["n"] else 0
