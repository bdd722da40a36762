import pytest
from pyspark.sql import functions as F

# (p_home, p_draw, p_away, exp_home, exp_away) -> tier, call, scenario, secondary
BOUNDARIES = [
    (0.55, 0.25, 0.20, 2.0, 1.0, "HIGH", True, "home_open", "Over 2.5 Goals"),
    (0.42, 0.30, 0.28, 1.5, 1.0, "MODERATE", False, "home_tight", "Under 2.5 Goals"),
    (0.22, 0.24, 0.54, 1.0, 2.0, "MODERATE", True, "away_open", "Over 2.5 Goals"),
    (0.30, 0.29, 0.41, 1.0, 1.25, "LOW", False, "away_tight", "Under 2.5 Goals"),
    (0.30, 0.40, 0.30, 1.5, 1.5, "LOW", True, "draw", "Under 2.5 Goals"),
    (0.25, 0.50, 0.25, 1.0, 1.0, "MODERATE", False, "draw", "Under 2.5 Goals"),
    (0.40, 0.20, 0.40, 1.0, 1.0, "LOW", False, "away_tight", "Under 2.5 Goals"),
]


def test_scoreline_rounds_the_binary_value(spark):
    from formline.functions.decisions import scoreline

    df = spark.createDataFrame([(0.35, 2.675), (0.25, 0.05)], "a double, b double")
    got = [r[0] for r in df.select(scoreline(F.col("a"), F.col("b"))).collect()]
    assert got == [f"{0.35:.1f} - {2.675:.1f}", f"{0.25:.1f} - {0.05:.1f}"]
