"""Leakage-free pre-match form.

Plan shape (one scan of the match table):

1. ``team_rows`` explodes each dated match into one row per named side
   (a narrow ``Generate``).
2. ``date_collisions`` counts rows per (team, date).  Matches in which a side
   plays twice that day are set aside, because their order would be ambiguous;
   the few such days are broadcast, so the match table stays where it is.
3. ``rolling_form`` shuffles team rows once by ``team``; both window specs
   (any venue, and same venue) reuse that partitioning.  A team plays at
   most once a day, so its history always fits one task.  Frames are the
   five previous rows, and a sum counts only when all five rows exist and
   are non-null.
4. ``form_by_match`` regroups the two sides of each match (one more
   exchange, by season file) with conditional aggregates instead of two
   self-joins.

Rows travel by team or by season file, never by the whole match key: rows of one
team or file arrive together, and their repeated names compress well.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formline.config import BROADCAST_ROW_LIMIT, FEATURE_TABLE_COLUMNS, FEATURES, FORM_WINDOW
from formline.functions.football import league_points
from formline.operators.matches import MATCH_KEY
from formline.operators.packing import sent_packed

TEAM_ROW_COLUMNS = (
    "source_file",
    "home_team",
    "away_team",
    "is_home",
    "team",
    "match_date",
    "goals_for",
    "goals_against",
    "result",
    "points",
)


def dated(match_table: DataFrame) -> DataFrame:
    return match_table.filter(F.col("match_date").isNotNull())


def team_rows(matches: DataFrame) -> DataFrame:
    """Two rows per match, one per named side, with goals from that side's view and league points.

    ``div`` rides along so matches can be rebuilt from their team rows.
    """
    home = F.struct(
        F.lit(1).alias("is_home"),
        F.col("home_team").alias("team"),
        F.col("home_goals").alias("goals_for"),
        F.col("away_goals").alias("goals_against"),
    )
    away = F.struct(
        F.lit(0).alias("is_home"),
        F.col("away_team").alias("team"),
        F.col("away_goals").alias("goals_for"),
        F.col("home_goals").alias("goals_against"),
    )
    rows = matches.select(*MATCH_KEY, "div", "match_date", "result", F.inline(F.array(home, away)))
    return rows.filter(F.col("team").isNotNull()).withColumn(
        "points", league_points(F.col("result"), F.col("is_home"))
    )


def date_collisions(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """(team, match_date) pairs where the team is a side of two or more matches."""
    return (
        rows.select("team", "match_date")
        .repartition(*([tasks] if tasks else []), "team")
        .groupBy("team", "match_date")
        .agg(F.count(F.lit(1)).alias("match_count"))
        .filter(F.col("match_count") >= 2)
    )


def flag_collisions(matches: DataFrame, collisions: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add ``collides``: true when either side of the match has a date collision.

    The collisions are counted first, so they should come from storage.  Up to
    ``row_limit`` of them are broadcast and no match is shuffled.
    """
    keys = collisions.select("team", "match_date").withColumn("hit", F.lit(True))
    if keys.count() <= row_limit:
        keys = F.broadcast(keys)
    h = keys.select(F.col("team").alias("home_team"), "match_date", F.col("hit").alias("home_hit"))
    a = keys.select(F.col("team").alias("away_team"), "match_date", F.col("hit").alias("away_hit"))
    flagged = matches.join(h, ["home_team", "match_date"], "left").join(a, ["away_team", "match_date"], "left")
    return flagged.withColumn(
        "collides", F.coalesce(F.col("home_hit"), F.lit(False)) | F.coalesce(F.col("away_hit"), F.lit(False))
    ).drop("home_hit", "away_hit")


def brought_together(rows: DataFrame, by: str, tasks: int | None = None, packed: Sequence[str] = ()) -> DataFrame:
    """``rows`` of :func:`team_rows`, extended or not, shuffled by one column to ``tasks`` tasks.

    Each name travels once and the opponent's comes last, so neighbouring rows of a team or file differ little and
    compress well.  The ``packed`` columns travel as one number.
    """
    home = F.col("is_home") == 1
    rebuilt = {
        "home_team": F.when(home, F.col("team")).otherwise(F.col("opponent")),
        "away_team": F.when(home, F.col("opponent")).otherwise(F.col("team")),
        "points": league_points(F.col("result"), F.col("is_home")),
    }
    opponent = F.when(home, F.col("away_team")).otherwise(F.col("home_team")).alias("opponent")
    sent = ["team", "source_file", *(c for c in rows.columns if c not in ("team", "source_file", *rebuilt))]
    rows_sent = rows.select(*sent, opponent)

    def send(r: DataFrame) -> DataFrame:
        return r.repartition(*([tasks] if tasks else []), by)

    together = sent_packed(rows_sent, packed, send) if packed else send(rows_sent)
    return together.select(*(rebuilt[c].alias(c) if c in rebuilt else c for c in rows.columns))


def _last_n(x: str, w, n: int) -> F.Column:
    return F.when(F.count(x).over(w) == n, F.sum(x).over(w))


def rolling_form(rows: DataFrame, n: int = FORM_WINDOW, tasks: int | None = None) -> DataFrame:
    """Each team row with its form over the previous ``n`` rows, and over the previous ``n`` at its venue.

    Requires at most one row per (team, match_date), which the collision rule
    guarantees; the current match never counts.  That rule also keeps a
    team's history short: it holds at most one row a day.  One exchange by team
    serves both window specs, because partitioning by team also satisfies
    (team, is_home).
    """
    overall = Window.partitionBy("team").orderBy("match_date").rowsBetween(-n, -1)
    venue = Window.partitionBy("team", "is_home").orderBy("match_date").rowsBetween(-n, -1)
    return brought_together(rows, "team", tasks).select(
        "*",
        _last_n("points", overall, n).alias("points_last_5"),
        _last_n("goals_for", overall, n).alias("goals_for_last_5"),
        _last_n("goals_against", overall, n).alias("goals_against_last_5"),
        _last_n("points", venue, n).alias("venue_points_last_5"),
        F.count(F.lit(1)).over(overall).alias("prior_rows"),
        F.count(F.lit(1)).over(venue).alias("prior_venue_rows"),
    )


_SUMS = ("points_last_5", "goals_for_last_5", "goals_against_last_5", "venue_points_last_5")


def has_form() -> F.Column:
    """Whether a row of :func:`rolling_form` has all its sums."""
    return reduce(and_, (F.col(c).isNotNull() for c in _SUMS))


def _side(is_home: int, col: str) -> F.Column:
    return F.max(F.when(F.col("is_home") == is_home, F.col(col)))


def form_by_match(form_rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per match with both sides' form, rebuilt from its team rows.

    ``div``, ``match_date`` and ``result`` are fixed by the match key, so they
    join the grouping keys: every aggregate buffer is then a number and the
    regroup runs as a hash aggregate.
    """
    form_rows = form_rows.drop("points", "prior_rows", "prior_venue_rows")
    sides = brought_together(form_rows, "source_file", tasks, (*_SUMS, "goals_for", "goals_against"))
    return sides.groupBy(*MATCH_KEY, "div", "match_date", "result").agg(
        F.coalesce(_side(1, "goals_for"), _side(0, "goals_against")).alias("home_goals"),
        F.coalesce(_side(1, "goals_against"), _side(0, "goals_for")).alias("away_goals"),
        _side(1, "points_last_5").alias("home_points_last_5"),
        _side(0, "points_last_5").alias("away_points_last_5"),
        _side(1, "goals_for_last_5").alias("home_goals_for_last_5"),
        _side(0, "goals_for_last_5").alias("away_goals_for_last_5"),
        _side(1, "goals_against_last_5").alias("home_goals_against_last_5"),
        _side(0, "goals_against_last_5").alias("away_goals_against_last_5"),
        _side(1, "venue_points_last_5").alias("home_home_points_last_5"),
        _side(0, "venue_points_last_5").alias("away_away_points_last_5"),
    )


def forms_by_window(rows: DataFrame, windows: Sequence[int], tasks: int | None = None) -> DataFrame:
    """One row per match, with ``forms``: for each ``n`` of ``windows`` the eight features over ``n`` team rows.

    All windows share one shuffle by team; only their frames differ.
    """
    sums = {}
    for n in windows:
        overall = Window.partitionBy("team").orderBy("match_date").rowsBetween(-n, -1)
        venue = Window.partitionBy("team", "is_home").orderBy("match_date").rowsBetween(-n, -1)
        sums |= {f"{c}_{n}": _last_n(c, overall, n) for c in ("points", "goals_for", "goals_against")}
        sums[f"venue_points_{n}"] = _last_n("points", venue, n)
    rows = brought_together(rows, "team", tasks).withColumns(sums)
    sources = [(v, side) for v in ("points", "goals_for", "goals_against", "venue_points") for side in (1, 0)]
    values = [_side(side, f"{v}_{n}").alias(f"f{n}_{i}") for n in windows for i, (v, side) in enumerate(sources)]
    forms = [
        F.struct(F.lit(n).alias("n"), *(F.col(f"f{n}_{i}").alias(f) for i, f in enumerate(FEATURES))) for n in windows
    ]
    by_match = brought_together(rows, "source_file", tasks).groupBy(*MATCH_KEY, "match_date", "result").agg(*values)
    return by_match.select(*MATCH_KEY, "match_date", "result", F.array(*forms).alias("forms"))


def complete() -> F.Column:
    """All eight features present; only named sides have any."""
    return reduce(and_, (F.col(f).isNotNull() for f in FEATURES))


def feature_rows(by_match: DataFrame) -> DataFrame:
    return by_match.filter(complete()).select(*FEATURE_TABLE_COLUMNS)


class FormBuild:
    """The intermediate frames of one feature-table build, each planned on first use."""

    def __init__(self, match_table: DataFrame, n: int = FORM_WINDOW, collisions: DataFrame | None = None,
                 tasks: int | None = None):
        """``collisions`` may be a stored copy, which saves finding them twice, and may come from a wider table than
        ``match_table`` (incremental refresh rebuilds a subset of matches but must flag collisions of the whole table).  ``tasks`` share the
        rows of each shuffle (see :mod:`formline.operators.shares`)."""
        self.match_table = match_table
        self.n = n
        self.tasks = tasks
        if collisions is not None:
            self.collisions = collisions

    @cached_property
    def dated(self) -> DataFrame:
        return dated(self.match_table)

    @cached_property
    def all_team_rows(self) -> DataFrame:
        return team_rows(self.dated)

    @cached_property
    def collisions(self) -> DataFrame:
        return date_collisions(self.all_team_rows, self.tasks)

    @cached_property
    def flagged(self) -> DataFrame:
        return flag_collisions(self.dated, self.collisions)

    @cached_property
    def team_rows(self) -> DataFrame:
        return team_rows(self.flagged.filter(~F.col("collides")).drop("collides"))

    @cached_property
    def form_rows(self) -> DataFrame:
        return rolling_form(self.team_rows, self.n, self.tasks)

    @cached_property
    def by_match(self) -> DataFrame:
        return form_by_match(self.form_rows, self.tasks)

    @cached_property
    def features(self) -> DataFrame:
        """The matches whose sides both have their form; other sides are left out before the regroup."""
        return feature_rows(form_by_match(self.form_rows.where(has_form()), self.tasks))

    def drop_reasons(self) -> DataFrame:
        """Why each match-table row has no feature row (first reason that holds)."""
        cols = ("source_file", "home_team", "away_team", "match_date")
        undated = self.match_table.filter(F.col("match_date").isNull()).select(
            *cols, F.lit("null_date").alias("reason")
        )
        null_side = F.col("home_team").isNull() | F.col("away_team").isNull()
        unnamed = self.dated.filter(null_side).select(*cols, F.lit("null_team").alias("reason"))
        colliding = self.flagged.filter(~null_side & F.col("collides")).select(
            *cols, F.lit("collision").alias("reason")
        )
        # Only sides without form are regrouped; the first reason of a match is its least.
        few = (F.col("prior_rows") < self.n) | (F.col("prior_venue_rows") < self.n)
        reasons = F.array(F.lit("home_history"), F.lit("away_history"), F.lit("unknown_result"))
        reason = F.when(few, 1 - F.col("is_home")).otherwise(2).alias("reason")
        sides = self.form_rows.where(~null_side & ~has_form()).select(*cols, reason)
        short = sides.groupBy(*cols).agg(F.get(reasons, F.min("reason")).alias("reason"))
        return undated.unionByName(unnamed).unionByName(colliding).unionByName(short)


def latest_venue_snapshots(features: DataFrame) -> DataFrame:
    """Each team's latest feature row at home and at away: its stored pre-match form.

    ``max_by`` per team is a partial aggregate, so a team with a long
    history costs one row per task before the shuffle.  Each number has its own, because
    numbers are aggregated by hash while a struct would have all rows sorted.
    """
    def side(name: str, team_col: str, prefix: str, venue_col: str) -> DataFrame:
        snap = {
            "snapshot_date": "match_date",
            "points_last_5": f"{prefix}_points_last_5",
            "goals_for_last_5": f"{prefix}_goals_for_last_5",
            "goals_against_last_5": f"{prefix}_goals_against_last_5",
            "venue_points_last_5": venue_col,
        }
        return (
            features.groupBy(F.col(team_col).alias("team"))
            .agg(*(F.max_by(c, "match_date").alias(alias) for alias, c in snap.items()))
            .select("team", F.lit(name).alias("side"), *snap)
        )

    return side("home", "home_team", "home", "home_home_points_last_5").unionByName(
        side("away", "away_team", "away", "away_away_points_last_5")
    )


def form_as_of(rows: DataFrame, as_of, n: int = FORM_WINDOW, tasks: int | None = None) -> DataFrame:
    """Every team's current form from its latest ``n`` rows (overall, home, away) before ``as_of``."""
    before = rows.filter(F.col("match_date") < F.lit(as_of)).select(
        "team", "match_date", "is_home", "points", "goals_for", "goals_against"
    ).repartition(*([tasks] if tasks else []), "team")
    latest = Window.partitionBy("team").orderBy(F.col("match_date").desc())
    latest_venue = Window.partitionBy("team", "is_home").orderBy(F.col("match_date").desc())
    ranked = before.select(
        "*",
        F.row_number().over(latest).alias("rn"), F.row_number().over(latest_venue).alias("rn_venue"),
    ).filter((F.col("rn") <= n) | (F.col("rn_venue") <= n))

    def total(col: str, cond) -> F.Column:
        x = F.when(cond, F.col(col))
        return F.when(F.count(x) == n, F.sum(x))

    recent = F.col("rn") <= n
    home = (F.col("is_home") == 1) & (F.col("rn_venue") <= n)
    away = (F.col("is_home") == 0) & (F.col("rn_venue") <= n)
    return ranked.groupBy("team").agg(
        F.max("match_date").alias("last_match"),
        total("points", recent).alias("points_last_5"),
        total("goals_for", recent).alias("goals_for_last_5"),
        total("goals_against", recent).alias("goals_against_last_5"),
        total("points", home).alias("home_points_last_5"),
        total("points", away).alias("away_points_last_5"),
    )
