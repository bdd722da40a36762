import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("formline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="formline-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


MATCH_SCHEMA = (
    "source_file string, div string, season string, match_date date, home_team string, away_team string, "
    "home_goals int, away_goals int, result string, loaded_at timestamp_ntz"
)


def match_table(spark, rows, div="T1-000001"):
    """Match-table rows from (date, home, away, home_goals, away_goals, result) tuples.

    Each row gets its own season file so that match identities stay unique,
    as they are in a real match table.
    """
    loaded = dt.datetime(2023, 9, 1)
    data = [
        (f"{div}_{i:03d}.csv", div, "2022_2023", dt.date.fromisoformat(d) if d else None, h, a, hg, ag, r, loaded)
        for i, (d, h, a, hg, ag, r) in enumerate(rows)
    ]
    return spark.createDataFrame(data, MATCH_SCHEMA)


# A two-team history (made up for the tests): 13 matches between X and Y.
TWO_TEAM_HISTORY = [
    ("2023-05-20", "X", "Y", 2, 0, "H"),
    ("2023-05-27", "Y", "X", 1, 1, "D"),
    ("2023-06-03", "X", "Y", 0, 1, "A"),
    ("2023-06-10", "Y", "X", 3, 2, "H"),
    ("2023-06-17", "X", "Y", 1, 0, "H"),
    ("2023-06-24", "Y", "X", 0, 0, "D"),
    ("2023-07-01", "X", "Y", 2, 2, "D"),
    ("2023-07-08", "Y", "X", 0, 3, "A"),
    ("2023-07-15", "X", "Y", 4, 1, "H"),
    ("2023-07-22", "Y", "X", 2, 1, "H"),
    ("2023-07-29", "X", "Y", 0, 2, "A"),
    ("2023-08-01", "Y", "X", 1, 1, "D"),
    ("2023-08-12", "X", "Y", 3, 0, "H"),
]
