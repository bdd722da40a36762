"""The result model and the goal-model bundle as MLlib pipelines.

Each pipeline carries its own standardisation stage (training means and
scales inlined into a ``SQLTransformer``), so a saved pipeline is the whole
scoring unit.  Objectives:

* Result model: multinomial logistic regression over classes A, D, H
  minimising ``sum(-log p_result) + 1/2 * ||W||^2`` with unpenalised
  intercepts.  MLlib averages the loss, so ``regParam = 1 / n``.
* Goal models: log-link Poisson regressions minimising
  ``mean(mu - y log mu) + 1/2 * ||w||^2``.  MLlib's IRLS scales the penalty
  by the mean working weight, which equals ``mean(y)`` at the optimum, so
  ``regParam = 1 / mean(y)`` per side.

Both fits run on standardised inputs with MLlib's own standardisation off.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.config import FEATURES, RESULT_CLASSES
from formline.functions.decisions import over_call, predicted_class
from formline.functions.football import result_label_index
from formline.operators.split import scale_of

RESULT_PREFIX = "rz"
GOAL_PREFIX = "gz"
BOTH_SCORE_PREFIX = "bz"


def _double(x: float) -> str:
    """A SQL double literal that round-trips exactly."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def scaling_stage(stats, prefix: str, features=FEATURES) -> SQLTransformer:
    parts = [
        f"(CAST(`{f}` AS DOUBLE) - {_double(m)}) / {_double(scale_of(s))} AS {prefix}{i + 1}"
        for i, (f, (m, s)) in enumerate(zip(features, stats))
    ]
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


def _assembler(prefix: str, n: int) -> VectorAssembler:
    return VectorAssembler(inputCols=[f"{prefix}{i + 1}" for i in range(n)], outputCol=f"{prefix}_vector")


def fit_result_model(train: DataFrame, stats, n_rows: int, tol: float = 1e-10, max_iter: int = 1000) -> PipelineModel:
    """Fit scaling plus multinomial logistic regression on training rows with a known result."""
    if n_rows <= 0:
        raise ValueError("no training rows for the result model")
    lr = LogisticRegression(
        featuresCol=f"{RESULT_PREFIX}_vector",
        labelCol="result_label",
        predictionCol="result_index",
        probabilityCol="result_probability",
        rawPredictionCol="result_raw",
        family="multinomial",
        regParam=1.0 / n_rows,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    pipe = Pipeline(stages=[scaling_stage(stats, RESULT_PREFIX), _assembler(RESULT_PREFIX, len(FEATURES)), lr])
    return pipe.fit(train.withColumn("result_label", result_label_index(F.col("result"))))


def fit_goal_models(train: DataFrame, stats, mean_home: float, mean_away: float,
                    tol: float = 1e-12, max_iter: int = 100) -> PipelineModel:
    """Fit scaling plus the home and away Poisson models as one bundle."""
    for side, m in (("home", mean_home), ("away", mean_away)):
        if not m or m <= 0:
            raise ValueError(f"mean {side} goals must be positive to fit the {side} goal model")

    def glr(label: str, pred: str, mean_y: float) -> GeneralizedLinearRegression:
        return GeneralizedLinearRegression(
            featuresCol=f"{GOAL_PREFIX}_vector",
            labelCol=label,
            predictionCol=pred,
            family="poisson",
            link="log",
            regParam=1.0 / mean_y,
            fitIntercept=True,
            maxIter=max_iter,
            tol=tol,
        )

    pipe = Pipeline(
        stages=[
            scaling_stage(stats, GOAL_PREFIX),
            _assembler(GOAL_PREFIX, len(FEATURES)),
            glr("home_goals", "exp_home", mean_home),
            glr("away_goals", "exp_away", mean_away),
        ]
    )
    return pipe.fit(train)


def fit_both_score_model(train: DataFrame, stats, n_rows: int, tol: float = 1e-10, max_iter: int = 1000) -> PipelineModel:
    """Fit scaling plus a two-class logistic regression of ``btts`` on training rows, penalised like the result model."""
    if n_rows <= 0:
        raise ValueError("no training rows for the both-teams-to-score model")
    lr = LogisticRegression(
        featuresCol=f"{BOTH_SCORE_PREFIX}_vector",
        labelCol="btts",
        predictionCol="btts_predicted",
        probabilityCol="btts_probability",
        rawPredictionCol="btts_raw",
        family="binomial",
        regParam=1.0 / n_rows,
        standardization=False,
        maxIter=max_iter,
        tol=tol,
    )
    stages = [scaling_stage(stats, BOTH_SCORE_PREFIX), _assembler(BOTH_SCORE_PREFIX, len(FEATURES)), lr]
    return Pipeline(stages=stages).fit(train.select("btts", *FEATURES))


def score_both_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``p_btts``, the probability that both teams score, and ``btts_call``, true above one half."""
    p = F.get(vector_to_array(F.col("btts_probability")), 1)
    scored = model.transform(df).withColumn("p_btts", F.coalesce(p, F.lit(0.0)))
    return scored.select(*df.columns, "p_btts", (F.col("p_btts") > 0.5).alias("btts_call"))


def result_coefficients(model: PipelineModel) -> list[tuple[str, str, float]]:
    """(class, term, coefficient) rows; intercepts centred to sum to zero."""
    lr = model.stages[-1]
    w = lr.coefficientMatrix.toArray()
    b = lr.interceptVector.toArray()
    b = b - b.mean()
    rows = []
    for k in range(w.shape[0]):
        cls = RESULT_CLASSES[k]
        rows.append((cls, "intercept", float(b[k])))
        rows += [(cls, f, float(w[k, j])) for j, f in enumerate(FEATURES)]
    return rows


def goal_coefficients(model: PipelineModel) -> list[tuple[str, str, float]]:
    rows = []
    for side, glm in (("home", model.stages[-2]), ("away", model.stages[-1])):
        rows.append((side, "intercept", float(glm.intercept)))
        rows += [(side, f, float(c)) for f, c in zip(FEATURES, glm.coefficients.toArray())]
    return rows


def score_results(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add p_away, p_draw, p_home (0 for a class absent from training) and ``predicted``."""
    out = model.transform(df)
    p = vector_to_array(F.col("result_probability"))
    probs = {
        name: F.coalesce(F.get(p, i), F.lit(0.0))
        for i, name in enumerate(("p_away", "p_draw", "p_home"))
    }
    out = out.withColumns(probs)
    return out.withColumn("predicted", predicted_class(F.col("p_away"), F.col("p_draw"), F.col("p_home"))).drop(
        "result_probability", "result_raw", "result_index", f"{RESULT_PREFIX}_vector",
        *[f"{RESULT_PREFIX}{i + 1}" for i in range(len(FEATURES))],
    )


def score_goals(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add exp_home, exp_away, exp_total and the over call."""
    out = model.transform(df).drop(f"{GOAL_PREFIX}_vector", *[f"{GOAL_PREFIX}{i + 1}" for i in range(len(FEATURES))])
    out = out.withColumn("exp_total", F.col("exp_home") + F.col("exp_away"))
    return out.withColumn("over_call", over_call(F.col("exp_total")))


def save(model: PipelineModel, path: str) -> str:
    model.write().save(path)
    return path


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
