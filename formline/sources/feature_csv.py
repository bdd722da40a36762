"""The feature table as CSV with a header: a portable exchange format.

Written with dates as ``yyyy-MM-dd`` and read back with a declared schema,
never by type inference.  Features are read as doubles first, because a
writer may emit whole numbers as ``8.0``, then cast exactly to bigint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formline.config import FEATURE_TABLE_COLUMNS, FEATURES

_TEXT = ("source_file", "div", "home_team", "away_team", "result")
_INT = ("home_goals", "away_goals")

# Keep surrounding spaces: team names with a trailing space are distinct teams,
# and Spark's CSV writer trims them unless told otherwise.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _file_schema() -> T.StructType:
    fields = []
    for c in FEATURE_TABLE_COLUMNS:
        if c == "match_date":
            t = T.DateType()
        elif c in _INT:
            t = T.IntegerType()
        elif c in FEATURES:
            t = T.DoubleType()
        else:
            t = T.StringType()
        fields.append(T.StructField(c, t, True))
    return T.StructType(fields)


def write(features: DataFrame, path: str) -> None:
    """Write the feature table as CSV under a new ``path`` (never overwritten)."""
    features.select(*FEATURE_TABLE_COLUMNS).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature-table CSV with the declared schema and restore whole-number features."""
    df = spark.read.schema(_file_schema()).options(mode="FAILFAST", **CSV_OPTIONS).csv(path)
    out = []
    for c in FEATURE_TABLE_COLUMNS:
        if c in FEATURES:
            out.append(F.col(c).cast("bigint").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
