"""Fixture requests scored as they arrive.

Requests stream in; each is validated against the stored venue snapshots
(a stream-static join), scored by the saved models and the decision rules,
and appended to the analysis table through a file sink whose checkpoint
makes every request land exactly once.  Features and models stay fixed
for the life of the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("div", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]
)


def request_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def start(scored: DataFrame, root: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append a scored request stream to the analysis table under ``root``."""
    w = (
        scored.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoints/analysis")
        .option("path", f"{root}/analysis")
        .outputMode("append")
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def analysis(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/analysis")
