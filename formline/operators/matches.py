"""From delivered feed lines to the current match table.

A season file is delivered many times; every delivery's lines are loaded
into ``match_feed``.  The match table keeps, per match identity
``(source_file, home_team, away_team)``, the line loaded last (then the
highest line number), provided its delivery's header carries the required
columns and its date is either empty or a real day-first date.

The version choice is a ``max_by`` aggregate rather than a ranking window.
Lines are brought together by season file, not by match: a match has few
lines, so combining them before the shuffle saves little, while lines of one
file repeat its name, division and teams and compress to a fraction.  The
stored versions keep that order, which later shuffles profit from as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.config import REQUIRED_HEADER_COLUMNS
from formline.functions.dates import parse_trimmed_day_first, status_of, trimmed
from formline.functions.football import is_known_result, result_from_score, season_of_file
from formline.operators.joins import lookup_join

MATCH_KEY = ("source_file", "home_team", "away_team")

MATCH_TABLE_COLUMNS = (
    "source_file",
    "div",
    "season",
    "match_date",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "result",
    "loaded_at",
)


def missing_columns(header: F.Column, required=REQUIRED_HEADER_COLUMNS) -> F.Column:
    """Required names absent from a header list, in the required order; exact comparison."""
    req = F.array(*[F.lit(c) for c in required])
    return F.filter(req, lambda c: ~F.coalesce(F.array_contains(header, c), F.lit(False)))


def header_check(season_files: DataFrame, required=REQUIRED_HEADER_COLUMNS) -> DataFrame:
    """One row per delivery: which required columns its header lacks and whether it is accepted."""
    missing = missing_columns(F.col("header_columns"), required)
    return season_files.select(
        "delivery_id",
        "file_name",
        missing.alias("missing_columns"),
        (F.size(missing) == 0).alias("accepted"),
    )


def header_layouts(season_files: DataFrame, required=REQUIRED_HEADER_COLUMNS) -> DataFrame:
    """Deliveries grouped by their exact, ordered header list."""
    return season_files.groupBy("header_columns").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("file_name").alias("files"),
        F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"),
    ).select(
        "header_columns",
        "deliveries",
        "files",
        "first_delivered",
        "last_delivered",
        (F.size(missing_columns(F.col("header_columns"), required)) == 0).alias("accepted"),
    )


def classify_lines(feed: DataFrame, season_files: DataFrame, required=REQUIRED_HEADER_COLUMNS) -> DataFrame:
    """Feed lines with their parsed date and, for rejected lines, the reason.

    ``reject_reason`` is 'missing_column' when the delivery's header lacks a
    required column (or the delivery is unknown), else 'bad_date' for a
    non-empty date that is not a real day-first date, else null.
    """
    deliveries = header_check(season_files.select("delivery_id", "file_name", "header_columns"), required).select(
        "delivery_id", F.col("accepted").alias("header_ok")
    )
    lines = lookup_join(feed, deliveries, "delivery_id", "left").withColumn("_date_text", trimmed(F.col("date_raw")))
    lines = lines.withColumn("match_date", parse_trimmed_day_first(F.col("_date_text")))
    status = status_of(F.col("date_raw"), F.col("_date_text"), F.col("match_date"))
    return lines.withColumn(
        "reject_reason",
        F.when(~F.coalesce(F.col("header_ok"), F.lit(False)), F.lit("missing_column")).when(
            status == "malformed", F.lit("bad_date")
        ),
    ).drop("header_ok", "_date_text")


def accepted_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reject_reason").isNull())


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected lines, one per (delivery_id, line_no); repeated copies count once."""
    rejected = classified.filter(F.col("reject_reason").isNotNull())
    return rejected.groupBy("delivery_id", "line_no").agg(
        F.any_value("source_file").alias("source_file"),
        F.any_value("date_raw").alias("date_raw"),
        F.any_value("reject_reason").alias("reason"),
    )


_VERSION_FIELDS = ("div", "match_date", "home_goals", "away_goals", "result", "loaded_at", "line_no")


def latest_versions(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per match identity, the accepted line with the greatest (loaded_at, line_no).

    Identity names compare exactly and null names equal each other (SQL
    grouping semantics).  Identical repeated lines tie and give the same row.
    Also carries ``first_scored_at``, the earliest load of an accepted line
    with both scores, for measuring how late results arrive.

    ``lines`` may be classified lines: rejected ones get a null ordering,
    which ``max_by`` skips.  Folding acceptance into the aggregate, rather
    than filtering first, keeps the date parsing from being inlined into a
    pushed-down filter and evaluated twice.

    ``tasks`` share the lines (see :mod:`formline.operators.shares`).
    """
    if not lines.isStreaming:  # a stream's state is dealt out by the whole match key
        lines = lines.repartition(*([tasks] if tasks else []), "source_file")
    ok = F.col("reject_reason").isNull() if "reject_reason" in lines.columns else F.lit(True)
    order = F.when(ok, F.struct("loaded_at", "line_no"))
    v = F.max_by(F.struct(*_VERSION_FIELDS), order)
    scored = ok & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    first_scored = F.min(F.when(scored, F.col("loaded_at")))
    agg = lines.groupBy(*MATCH_KEY).agg(v.alias("v"), first_scored.alias("first_scored_at"))
    return agg.filter(F.col("v").isNotNull()).select(
        *MATCH_KEY, *[F.col(f"v.{c}").alias(c) for c in _VERSION_FIELDS], "first_scored_at"
    )


def match_table_from_versions(versions: DataFrame) -> DataFrame:
    """Keep matches whose latest version is finished: both scores and the result present."""
    finished = versions.filter(
        F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull() & F.col("result").isNotNull()
    )
    return finished.select(
        "source_file",
        "div",
        season_of_file(F.col("source_file")).alias("season"),
        "match_date",
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
        "result",
        "loaded_at",
    )


def build_match_table(feed: DataFrame, season_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(match_table, quarantine)`` from feed lines and deliveries."""
    classified = classify_lines(feed, season_files)
    table = match_table_from_versions(latest_versions(classified))
    return table, quarantine(classified)


def upcoming_matches(versions: DataFrame) -> DataFrame:
    """Matches whose latest version is still a schedule row (no home score yet)."""
    return versions.filter(F.col("home_goals").isNull())


def score_corrections(accepted: DataFrame) -> DataFrame:
    """Matches whose score was restated: first and final scores and the number of distinct scores."""
    scored = accepted.filter(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    order = F.struct("loaded_at", "line_no")
    score = F.struct("home_goals", "away_goals")
    agg = scored.groupBy(*MATCH_KEY).agg(
        F.min_by(score, order).alias("first"),
        F.max_by(score, order).alias("final"),
        F.count_distinct("home_goals", "away_goals").alias("versions"),
    )
    return agg.filter(F.col("versions") > 1).select(
        *MATCH_KEY,
        F.col("first.home_goals").alias("first_home_goals"),
        F.col("first.away_goals").alias("first_away_goals"),
        F.col("final.home_goals").alias("final_home_goals"),
        F.col("final.away_goals").alias("final_away_goals"),
        "versions",
    )


def result_code_issues(match_table: DataFrame) -> DataFrame:
    """Rows whose result code is unknown or disagrees with the score."""
    implied = result_from_score(F.col("home_goals"), F.col("away_goals"))
    issue = F.when(~is_known_result(F.col("result")), F.lit("unknown_code")).when(
        F.col("result") != implied, F.lit("contradicts_score")
    )
    return match_table.select(
        *MATCH_KEY, "home_goals", "away_goals", "result", issue.alias("issue")
    ).filter(F.col("issue").isNotNull())


def result_arrivals(versions: DataFrame, late_days: int) -> DataFrame:
    """Per division: dated results, results first loaded over ``late_days`` after the match, worst delay."""
    finished = F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull() & F.col("result").isNotNull()
    delays = versions.filter(finished & F.col("match_date").isNotNull()).select(
        "div", F.datediff(F.to_date("first_scored_at"), F.col("match_date")).alias("delay_days")
    )
    return delays.groupBy("div").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(F.col("delay_days") > late_days).alias("late_results"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
    )


def delivery_reconciliation(feed: DataFrame, season_files: DataFrame) -> DataFrame:
    """Declared against loaded line counts per delivery."""
    loaded = feed.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("loaded_rows"), F.count_distinct("line_no").alias("distinct_lines")
    )
    d = season_files.select("delivery_id", "declared_rows").join(loaded, "delivery_id", "left")
    loaded_rows = F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint")
    distinct_lines = F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") != distinct_lines, F.lit("mismatch"))
        .when(loaded_rows > distinct_lines, F.lit("repeated"))
        .otherwise(F.lit("ok"))
    )
    return d.select(
        "delivery_id",
        "declared_rows",
        loaded_rows.alias("loaded_rows"),
        distinct_lines.alias("distinct_lines"),
        status.alias("status"),
    )


def merge_versions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Latest version per match identity over two versions tables (idempotent: merging twice changes nothing)."""
    cols = (*MATCH_KEY, *_VERSION_FIELDS, "first_scored_at")
    both = current.select(*cols).unionByName(incoming.select(*cols))
    v = F.max_by(F.struct(*_VERSION_FIELDS), F.struct("loaded_at", "line_no"))
    return both.groupBy(*MATCH_KEY).agg(v.alias("v"), F.min("first_scored_at").alias("first_scored_at")).select(
        *MATCH_KEY, *[F.col(f"v.{c}").alias(c) for c in _VERSION_FIELDS], "first_scored_at"
    )


def key_condition(left: DataFrame, right: DataFrame):
    """Null-safe equality on the match identity (null names equal each other)."""
    cond = None
    for c in MATCH_KEY:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond
