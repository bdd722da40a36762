"""Decision rules that turn model outputs into tiers and recommendations.

All rules see unrounded probabilities and expected goals; rounding happens
only in the scoreline text.  Each rule returns null when its inputs are
null, so unscored fixtures never fall through to a default tier or pick.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formline.config import GOAL_LINE, HIGH_CONFIDENCE, MODERATE_CONFIDENCE

# Text of the picks shown to users.
DRAW_PICK = "Draw / Double Chance"
WIN_SUFFIX = " Win"
OVER_PICK = "Over 2.5 Goals"
UNDER_PICK = "Under 2.5 Goals"

# Scenario codes: predicted side and whether the match is expected to be open.
SCENARIOS = ("home_open", "home_tight", "away_open", "away_tight", "draw")

TIERS = ("HIGH", "MODERATE", "LOW")


def predicted_class(p_away: Column, p_draw: Column, p_home: Column) -> Column:
    """The most probable class; ties go to A, then D, then H."""
    return (
        F.when((p_away >= p_draw) & (p_away >= p_home), F.lit("A"))
        .when(p_draw >= p_home, F.lit("D"))
        .when(p_home.isNotNull(), F.lit("H"))
    )


def confidence_tier(
    p_home: Column,
    p_draw: Column,
    p_away: Column,
    high: float = HIGH_CONFIDENCE,
    moderate: float = MODERATE_CONFIDENCE,
) -> Column:
    top = F.greatest(p_home, p_draw, p_away)
    return (
        F.when(p_home.isNull() | p_draw.isNull() | p_away.isNull(), F.lit(None).cast("string"))
        .when(top >= high, F.lit("HIGH"))
        .when(top >= moderate, F.lit("MODERATE"))
        .otherwise(F.lit("LOW"))
    )


def over_call(exp_total: Column, line: float = GOAL_LINE) -> Column:
    """Over only when the expected total is strictly above the line."""
    return exp_total > F.lit(line)


def scenario(prediction: Column, is_over: Column) -> Column:
    return (
        F.when(prediction == "H", F.when(is_over, "home_open").otherwise("home_tight"))
        .when(prediction == "A", F.when(is_over, "away_open").otherwise("away_tight"))
        .when(prediction == "D", F.lit("draw"))
    )


def primary_pick(prediction: Column, home_team: Column, away_team: Column) -> Column:
    return (
        F.when(prediction == "H", F.concat(home_team, F.lit(WIN_SUFFIX)))
        .when(prediction == "A", F.concat(away_team, F.lit(WIN_SUFFIX)))
        .when(prediction == "D", F.lit(DRAW_PICK))
    )


def secondary_pick(prediction: Column, is_over: Column) -> Column:
    """Over when the call is over, except that a predicted draw always picks under."""
    return F.when(prediction.isNull() | is_over.isNull(), F.lit(None).cast("string")).when(
        is_over & (prediction != "D"), F.lit(OVER_PICK)
    ).otherwise(F.lit(UNDER_PICK))


def one_decimal(x: Column) -> Column:
    """Text of x to one decimal, rounding the exact binary value half to even."""
    return F.regexp_replace(F.format_number(x, 1), ",", "")


def scoreline(exp_home: Column, exp_away: Column) -> Column:
    """Projected score such as '1.8 - 0.9'."""
    return F.when(
        exp_home.isNotNull() & exp_away.isNotNull(),
        F.concat(one_decimal(exp_home), F.lit(" - "), one_decimal(exp_away)),
    )
