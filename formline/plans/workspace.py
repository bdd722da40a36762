"""One run of the jobs over a folder of feed tables.

Stages are computed on first use and stored; every later stage reads the stored
copy, so lineage stays short and lost executors recompute from storage instead
of from the raw feed.  Tables and models that several jobs need are stored under
the state of their input (``kept``): later jobs over the same input read them, and
changed input gets new ones.  A job whose purpose is to build such a table or
model names it in ``rebuild`` and replaces the stored one.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.config import FORM_WINDOW, SPLIT_DATE
from formline.operators import form, matches
from formline.operators.shares import tasks_for
from formline.sources import tables
from formline.sources.store import TableStore, shared_folder

log = logging.getLogger(__name__)


class Workspace:
    """The stages of one run over ``data_dir``, computed lazily and published under one run folder."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        job: str,
        store: TableStore | None = None,
        split_date=SPLIT_DATE,
        window: int = FORM_WINDOW,
        rebuild: tuple[str, ...] = (),
        feed: DataFrame | None = None,
        kept_in: str | None = None,
    ):
        """``feed`` replaces the folder's feed, for instance by its lines up to a day; ``kept_in`` is the folder
        for tables and models that outlast the run, by default one for all jobs in the cluster's shared folder."""
        self.spark = spark
        self.data_dir = data_dir
        self.store = store or TableStore.for_job(spark, job)
        self.split_date = split_date
        self.window = window
        self.rebuild = rebuild
        self.kept_in = kept_in or f"{shared_folder(spark)}/formline/kept"
        if feed is not None:
            self.feed = feed
        self.report: dict[str, int] = {}

    # -- stored for later jobs --------------------------------------------------
    @cached_property
    def kept(self) -> TableStore:
        """Tables and models built from this input with these settings."""
        state = tables.state_of(self.feed, self.season_files)
        return TableStore(self.spark, f"{self.kept_in}/{state}-{self.split_date:%Y%m%d}-{self.window}")

    def is_kept(self, name: str) -> bool:
        return name not in self.rebuild and self.kept.current_path(name) is not None

    def _kept_table(self, name: str, build) -> DataFrame:
        return self.kept.read(name) if self.is_kept(name) else self.kept.publish_and_read(build(), name)

    def _kept_model(self, name: str, fit) -> str:
        """Path of a saved model; the one-row table ``name`` names it once it is complete."""
        from formline.operators import models

        if not self.is_kept(name):
            path = models.save(fit(), self.kept.new_path(f"{name}_files"))
            self.kept.publish(self.spark.createDataFrame([(path,)], "path string"), name)
        return self.kept.read(name).first()["path"]

    # -- inputs ---------------------------------------------------------------
    @cached_property
    def feed(self) -> DataFrame:
        return tables.spread(tables.match_feed(self.spark, self.data_dir))

    @cached_property
    def season_files(self) -> DataFrame:
        return tables.season_files(self.spark, self.data_dir)

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    # -- match table ----------------------------------------------------------
    @cached_property
    def classified(self) -> DataFrame:
        return matches.classify_lines(self.feed, self.season_files)

    @cached_property
    def accepted(self) -> DataFrame:
        return matches.accepted_lines(self.classified)

    @cached_property
    def versions(self) -> DataFrame:
        """Latest accepted version of every match identity, finished or not (stored)."""
        return self._kept_table("match_versions", lambda: matches.latest_versions(self.classified, tasks_for(self.feed)))

    @cached_property
    def quarantine(self) -> DataFrame:
        return self.store.publish_and_read(matches.quarantine(self.classified), "quarantine")

    @cached_property
    def match_table(self) -> DataFrame:
        """The current match table: the finished rows of the stored versions table."""
        return matches.match_table_from_versions(self.versions)

    def publish_match_table(self) -> DataFrame:
        """Write the match table as its own snapshot and return the stored copy."""
        return self.kept.publish_and_read(self.match_table, "match_table")

    def match_table_report(self) -> dict[str, int]:
        """Lines read, lines rejected and matches kept (three small jobs, run on request)."""
        self.report.update(
            lines_read=self.feed.count(), lines_rejected=self.quarantine.count(), matches_kept=self.match_table.count()
        )
        log.info("match table: %s", self.report)
        return self.report

    # -- features -------------------------------------------------------------
    @cached_property
    def tasks(self) -> int:
        """Tasks that share the match table's rows."""
        return tasks_for(self.match_table)

    @cached_property
    def collisions(self) -> DataFrame:
        """Teams with several matches on one date (stored)."""
        return self._kept_table("date_collisions", lambda: form.FormBuild(self.match_table, tasks=self.tasks).collisions)

    @cached_property
    def form(self) -> form.FormBuild:
        return form.FormBuild(self.match_table, self.window, self.collisions, self.tasks)

    @cached_property
    def feature_table(self) -> DataFrame:
        """The feature table (stored)."""
        return self._kept_table("feature_table", lambda: self.form.features)

    def feature_table_report(self) -> dict[str, int]:
        """Publishes the excluded date collisions and counts matches, usable and dropped matches."""
        collisions = self.store.publish_and_read(self.collisions, "date_collisions")
        usable = self.feature_table.count()
        total = self.match_table.count()
        self.report.update(
            feature_matches=total, usable_matches=usable, dropped_matches=total - usable,
            collision_keys=collisions.count(),
        )
        log.info("feature table: %s", self.report)
        return self.report

    @cached_property
    def labelled(self) -> DataFrame:
        """Feature rows with a known result, tagged 'train' before the split date and 'test' from it."""
        from formline.operators.split import labelled_rows

        return labelled_rows(self.feature_table, self.split_date)

    # -- models ---------------------------------------------------------------
    @cached_property
    def train(self) -> DataFrame:
        return self.labelled.filter(F.col("split") == "train")

    def _fit(self, fit):
        """Run ``fit`` on the training rows persisted for the solver's many passes, then release them.

        Memory-and-disk persistence only saves recomputation; a lost block is
        rebuilt from the stored feature table, so it is not a lineage cut.
        """
        rows = self.train.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return fit(rows)
        finally:
            rows.unpersist()

    @cached_property
    def test(self) -> DataFrame:
        return self.labelled.filter(F.col("split") == "test")

    @cached_property
    def train_summary(self) -> dict:
        """Training row count and mean goals per side (one aggregate)."""
        row = self.train.agg(
            F.count(F.lit(1)).alias("n"), F.avg("home_goals").alias("home"), F.avg("away_goals").alias("away")
        ).first()
        return {"n": row["n"], "mean_home": row["home"], "mean_away": row["away"]}

    @cached_property
    def scaler(self) -> list[tuple[float, float]]:
        from formline.operators.split import scaler_stats

        return scaler_stats(self.train)

    @cached_property
    def fitted_result_model(self):
        """The result model (scaling included) as fitted, before any saving."""
        from formline.operators import models

        stats, n = self.scaler, self.train_summary["n"]
        return self._fit(lambda rows: models.fit_result_model(rows, stats, n))

    @cached_property
    def result_model_path(self) -> str:
        """Where the fitted result model is saved."""
        return self._kept_model("result_model", lambda: self.fitted_result_model)

    @cached_property
    def fitted_goal_model(self):
        """The home and away goal models as one bundle, as fitted, before any saving."""
        from formline.operators import models

        s, stats = self.train_summary, self.scaler
        return self._fit(lambda rows: models.fit_goal_models(rows, stats, s["mean_home"], s["mean_away"]))

    @cached_property
    def goal_model_path(self) -> str:
        """Where the fitted goal-model bundle is saved."""
        return self._kept_model("goal_model", lambda: self.fitted_goal_model)

    @cached_property
    def result_model(self):
        from formline.operators import models

        return models.load(self.result_model_path)

    @cached_property
    def goal_model(self):
        from formline.operators import models

        return models.load(self.goal_model_path)

    @cached_property
    def both_score_model(self):
        """The both-teams-to-score model, fitted on the training rows and saved."""
        from formline.operators import models
        from formline.operators.split import with_goal_labels

        def fit():
            stats, n = self.scaler, self.train_summary["n"]
            return self._fit(lambda rows: models.fit_both_score_model(with_goal_labels(rows), stats, n))

        return models.load(self._kept_model("both_score_model", fit))

    def fit_models(self) -> None:
        """Fit the result model and the goal bundle concurrently.

        Each fit is a sequence of small solver jobs that leaves most task
        slots idle, so submitting both from two driver threads lets Spark
        interleave their tasks.  Shared inputs are computed first.
        """
        if "result_model_path" in self.__dict__ and "goal_model_path" in self.__dict__:
            return
        if not (self.is_kept("result_model") and self.is_kept("goal_model")):
            _ = self.scaler, self.train_summary
        with ThreadPoolExecutor(max_workers=2) as pool:
            jobs = [pool.submit(lambda: self.result_model_path), pool.submit(lambda: self.goal_model_path)]
            for job in jobs:
                job.result()

    def score(self, df: DataFrame) -> DataFrame:
        """Both models applied to rows carrying the eight features."""
        from formline.operators import models

        self.fit_models()
        return models.score_goals(self.goal_model, models.score_results(self.result_model, df))

    def _held_out(self, scored_by, name: str) -> DataFrame:
        from formline.operators.split import with_goal_labels

        return self._kept_table(
            name, lambda: scored_by(with_goal_labels(self.test)).withColumn("actual", F.col("result"))
        )

    @cached_property
    def held_out_results(self) -> DataFrame:
        """Test rows scored by the result model only, with goal labels (stored)."""
        from formline.operators import models

        return self._held_out(lambda df: models.score_results(self.result_model, df), "held_out_results")

    @cached_property
    def held_out_goals(self) -> DataFrame:
        """Test rows scored by the goal models only, with goal labels (stored)."""
        from formline.operators import models

        return self._held_out(lambda df: models.score_goals(self.goal_model, df), "held_out_goals")

    @cached_property
    def held_out(self) -> DataFrame:
        """Test rows scored by both models, with goal labels (stored)."""
        return self._held_out(self.score, "held_out_scores")

    # -- fixtures -------------------------------------------------------------
    @cached_property
    def latest(self) -> DataFrame:
        """Each team's latest home and away feature-row snapshot (stored)."""
        return self._kept_table("latest_venue_form", lambda: form.latest_venue_snapshots(self.feature_table))
