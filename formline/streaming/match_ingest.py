"""The match table maintained by Structured Streaming.

Feed lines arrive as a stream (in load order).  A stream-static join with
the deliveries' headers classifies each line; rejected lines go to a
quarantine file sink, and accepted lines feed a stateful aggregation that
keeps, per match identity, the latest version (``max_by`` on load time and
line number) -- the same rule as the batch build, so the order lines arrive
in does not change the outcome.  Each micro-batch's updated identities are
appended to a change log; the match table is the latest change per identity.

The state holds every match seen so far, so it is kept in RocksDB on the executors'
disks rather than in their memory.  Progress and state live in the query checkpoints, so a restarted query
resumes where it stopped; a replayed micro-batch only appends versions that
are already in the log, which the latest-per-identity read absorbs.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from formline.operators import matches
from formline.sources.store import new_version_id

FEED_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("div", T.StringType()),
        T.StructField("date_raw", T.StringType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("home_goals", T.IntegerType()),
        T.StructField("away_goals", T.IntegerType()),
        T.StructField("result", T.StringType()),
    ]
)


def feed_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Feed lines arriving as Parquet files in ``folder``, oldest files first."""
    return (
        spark.readStream.schema(FEED_STREAM_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


# Settings that a query takes over from its session when it starts.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Queries started inside keep their state in RocksDB; the session's own settings return afterwards."""
    before = {name: spark.conf.get(name, None) for name in _STATE_ON_DISK}
    for name, value in _STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _append_changes(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{root}/changes/{batch_id:012d}-{new_version_id()}")

    return write


def start(
    spark: SparkSession,
    lines: DataFrame,
    season_files: DataFrame,
    root: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Start the quarantine and version-state queries; returns both handles."""
    classified = matches.classify_lines(lines, season_files)
    rejected = classified.filter(F.col("reject_reason").isNotNull()).select(
        "delivery_id", "line_no", "source_file", "date_raw", F.col("reject_reason").alias("reason")
    )
    versions = matches.latest_versions(classified)

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")

    q_quarantine = trig(
        rejected.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoints/quarantine")
        .option("path", f"{root}/quarantine")
        .outputMode("append")
    ).start()
    with _state_on_disk(spark):
        q_versions = trig(
            versions.writeStream.outputMode("update")
            .option("checkpointLocation", f"{root}/_checkpoints/versions")
            .foreachBatch(_append_changes(root))
        ).start()
    return [q_quarantine, q_versions]


def versions(spark: SparkSession, root: str) -> DataFrame:
    """Latest version per identity over the change log."""
    log = spark.read.parquet(f"{root}/changes/*")
    return matches.merge_versions(log.limit(0), log)


def match_table(spark: SparkSession, root: str) -> DataFrame:
    return matches.match_table_from_versions(versions(spark, root)).select(*matches.MATCH_TABLE_COLUMNS)


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine").dropDuplicates(["delivery_id", "line_no"])
