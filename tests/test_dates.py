import datetime as dt

from pyspark.sql import functions as F

from formline.functions.dates import date_status, parse_day_first, season_start_year


def test_day_first_dates(spark):
    cases = [
        ("01/02/2021", dt.date(2021, 2, 1), "ok"),
        ("01/02/21", dt.date(2021, 2, 1), "ok"),
        ("1/2/21", dt.date(2021, 2, 1), "ok"),
        (" 5/3/2024 ", dt.date(2024, 3, 5), "ok"),
        ("29/02/2024", dt.date(2024, 2, 29), "ok"),
        ("29/02/2023", None, "malformed"),
        ("31/02/2021", None, "malformed"),
        ("1/13/2021", None, "malformed"),
        ("2022-03-05", None, "malformed"),
        ("17-09-2022", None, "malformed"),
        ("tbc", None, "malformed"),
        ("", None, "empty"),
        ("   ", None, "empty"),
        (None, None, "empty"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "raw string")
    got = df.select("raw", parse_day_first(F.col("raw")).alias("d"), date_status(F.col("raw")).alias("s")).collect()
    assert [(r["raw"], r["d"], r["s"]) for r in got] == cases


def test_season_start(spark):
    df = spark.createDataFrame([(dt.date(2023, 7, 31),), (dt.date(2023, 8, 1),)], "d date")
    assert [r[0] for r in df.select(season_start_year(F.col("d"))).collect()] == [2022, 2023]
