"""Reading the feed tables.

Every reader selects only the columns its caller needs, so the Parquet scan
prunes the rest (``match_feed.extra_fields`` alone can hold 1,600 characters
per line).
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Feed columns the match table needs.
FEED_MATCH_COLUMNS = (
    "source_file",
    "line_no",
    "delivery_id",
    "loaded_at",
    "div",
    "date_raw",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "result",
)

TABLES = ("match_feed", "season_files", "competitions", "countries", "fixture_requests")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one table of ``data_dir``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def match_feed(spark: SparkSession, data_dir: str, columns: Sequence[str] = FEED_MATCH_COLUMNS) -> DataFrame:
    return read_table(spark, data_dir, "match_feed", columns)


def season_files(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "season_files", columns)


def competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "competitions")


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "countries")


def fixture_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fixture_requests")


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    A large feed arrives in many files and row groups and is already split
    finely; a small one packed into a couple of row groups would otherwise
    run its parsing and partial aggregation on only a few cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def state_of(feed: DataFrame, season_files: DataFrame) -> str:
    """A name for the content that the match table is built from; any changed, added or repeated line changes it.

    One aggregate over the needed columns; the order of rows and files doesn't matter.
    """
    parts = []
    for df in (feed.select(*FEED_MATCH_COLUMNS), season_files.select("delivery_id", "header_columns")):
        # Hashes skip nulls, so a number says which columns are null.  Two independent sums, exact as decimals.
        nulls = sum((F.col(c).isNull().cast("int") * 2**i for i, c in enumerate(df.columns)), F.lit(0))
        sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *df.columns).cast("decimal(20,0)")) for seed in (1, 2)]
        parts += list(df.agg(F.count(F.lit(1)), *sums).first())
    return hashlib.sha256(repr([str(p) for p in parts]).encode()).hexdigest()[:24]
