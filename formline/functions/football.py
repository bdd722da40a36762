"""League rules on match rows: points, result codes, goal labels, seasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formline.config import GOAL_LINE, RESULT_CLASSES


def is_known_result(result: Column) -> Column:
    """True only for the exact codes H, D and A (case and spaces matter)."""
    return result.isin(*RESULT_CLASSES)


def league_points(result: Column, is_home: Column) -> Column:
    """Points a side earns: 3 for a win, 1 for a draw, 0 for a loss.

    The result code is trusted as written; any other code gives null, which
    then nulls every form window that holds the match.
    """
    home = is_home == 1
    return (
        F.when(result == "H", F.when(home, 3).otherwise(0))
        .when(result == "D", F.lit(1))
        .when(result == "A", F.when(home, 0).otherwise(3))
        .cast("int")
    )


def result_from_score(home_goals: Column, away_goals: Column) -> Column:
    """Result code implied by a score."""
    return (
        F.when(home_goals > away_goals, F.lit("H"))
        .when(home_goals < away_goals, F.lit("A"))
        .when(home_goals == away_goals, F.lit("D"))
    )


def season_of_file(source_file: Column) -> Column:
    """Season ``yyyy_yyyy`` named at the end of a season file name."""
    return F.regexp_extract(source_file, r"(\d{4}_\d{4})\.csv$", 1)


def total_goals(home_goals: Column, away_goals: Column) -> Column:
    return (home_goals + away_goals).cast("int")


def over_line(total: Column, line: float = GOAL_LINE) -> Column:
    """1 when the total is strictly above the goal line, else 0."""
    return F.when(total > F.lit(line), 1).otherwise(0).cast("int")


def both_teams_scored(home_goals: Column, away_goals: Column) -> Column:
    return F.when((home_goals >= 1) & (away_goals >= 1), 1).otherwise(0).cast("int")


def result_label_index(result: Column) -> Column:
    """Class index of a result code in model order A=0, D=1, H=2."""
    expr = None
    for i, code in enumerate(RESULT_CLASSES):
        expr = F.when(result == code, float(i)) if expr is None else expr.when(result == code, float(i))
    return expr
