"""Defaults shared by the jobs.

Every value here is a parameter of the functions that use it; these are only
the defaults.
"""

from __future__ import annotations

import datetime as _dt

# Header names a season file must carry for its lines to enter the match table,
# in the order they are reported when missing.
REQUIRED_HEADER_COLUMNS = ("Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR")

# Full-time result codes and the class order used by the result model.
RESULT_CLASSES = ("A", "D", "H")

# Number of previous matches summed into each form feature.
FORM_WINDOW = 5

# Matches before this date train the models; matches on or after it test them.
SPLIT_DATE = _dt.date(2023, 8, 1)

# Default "as of" date for current-form snapshots (end of the delivered feed).
DEFAULT_AS_OF = _dt.date(2026, 1, 15)

# The season whose matches are still being played.
CURRENT_SEASON = "2025_2026"

# Seasons start on 1 August.
SEASON_START_MONTH = 8

# Model inputs, in model order.
FEATURES = (
    "home_points_last_5",
    "away_points_last_5",
    "home_goals_for_last_5",
    "away_goals_for_last_5",
    "home_goals_against_last_5",
    "away_goals_against_last_5",
    "home_home_points_last_5",
    "away_away_points_last_5",
)

# Column order of the stored feature table.
FEATURE_TABLE_COLUMNS = (
    "source_file",
    "div",
    "match_date",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "result",
) + FEATURES

# Decision thresholds: confidence tiers on the top probability, and the
# goal line for the over/under call.
HIGH_CONFIDENCE = 0.55
MODERATE_CONFIDENCE = 0.42
GOAL_LINE = 2.5

# A result first loaded more than this many days after the match is late.
LATE_RESULT_DAYS = 31

# Match-table rows or feed lines that one task sorts in memory.
ROWS_PER_TASK = 250_000

# Largest row count of a dimension table that may be broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000
