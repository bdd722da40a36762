"""The match table as a stream of feed lines keeps it."""

import datetime as dt
from pathlib import Path

from formline.streaming import match_ingest


def test_matches_seen_so_far_are_kept_on_disk(spark, tmp_path):
    # Lines made up for the test: a match whose score a later line restates.
    lines = [
        ("A1-000001_2023_2024.csv", 1, 1, dt.datetime(2024, 1, day), "A1-000001", "01/01/2024", "X", "Y", goals, 0, "H")
        for day, goals in ((2, 1), (3, 2))
    ]
    for i, line in enumerate(lines):
        spark.createDataFrame([line], match_ingest.FEED_STREAM_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/feed/{i}")
    header = ["Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR"]
    files = spark.createDataFrame(
        [(1, "A1-000001_2023_2024.csv", header)], "delivery_id bigint, file_name string, header_columns array<string>"
    )
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    root = f"{tmp_path}/out"
    for query in match_ingest.start(spark, match_ingest.feed_stream(spark, f"{tmp_path}/feed"), files, root):
        query.awaitTermination()
    assert [r.home_goals for r in match_ingest.match_table(spark, root).collect()] == [2]
    assert list(Path(root, "_checkpoints/versions/state").rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider
