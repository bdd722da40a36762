import numpy as np
import pytest

from formline.config import FEATURES, RESULT_CLASSES
from formline.operators import models, split


def newton_logistic(x, y):
    """Brute-force optimum of sum(-log p_y) + 1/2 ||W||^2 with free, centred intercepts."""
    n = len(x)
    xd = np.hstack([np.ones((n, 1)), x])
    k = 3
    yy = np.eye(k)[y]
    th = np.zeros((k, xd.shape[1]))
    mask = np.ones_like(th)
    mask[:, 0] = 0
    for _ in range(100):
        lg = xd @ th.T
        lg -= lg.max(1, keepdims=True)
        p = np.exp(lg)
        p /= p.sum(1, keepdims=True)
        g = (p - yy).T @ xd + th * mask
        w = p[:, :, None] * (np.eye(k)[None] - p[:, None, :])
        h = np.einsum("icd,ij,il->cjdl", w, xd, xd).reshape(th.size, th.size) + np.diag(mask.ravel())
        step = np.linalg.lstsq(h, g.ravel(), rcond=None)[0].reshape(th.shape)
        th -= step
        if np.abs(step).max() < 1e-13:
            break
    th[:, 0] -= th[:, 0].mean()
    return th


def newton_poisson(x, y):
    """Brute-force optimum of mean(mu - y log mu) + 1/2 ||w||^2 with a free intercept."""
    n = len(x)
    xd = np.hstack([np.ones((n, 1)), x])
    b = np.zeros(xd.shape[1])
    b[0] = np.log(y.mean())
    mask = np.ones_like(b)
    mask[0] = 0
    for _ in range(100):
        mu = np.exp(xd @ b)
        g = (mu - y) @ xd / n + b * mask
        h = (xd * mu[:, None]).T @ xd / n + np.diag(mask)
        step = np.linalg.solve(h, g)
        b -= step
        if np.abs(step).max() < 1e-13:
            break
    return b


@pytest.fixture(scope="module")
def training(spark):
    # Invented form values with a planted home advantage, for the tests only.
    rng = np.random.default_rng(7)
    n = 600
    feats = rng.integers(0, 16, size=(n, len(FEATURES)))
    strength = (feats[:, 0] - feats[:, 1]) / 6.0 + 0.3
    p_home = 1 / (1 + np.exp(-strength))
    u = rng.random(n)
    result = np.where(u < p_home * 0.8, "H", np.where(u < p_home * 0.8 + 0.25, "D", "A"))
    hg = rng.poisson(np.exp(0.3 + 0.05 * (feats[:, 2] - 7) / 3))
    ag = rng.poisson(np.exp(0.1 + 0.04 * (feats[:, 3] - 7) / 3))
    rows = [tuple(int(v) for v in feats[i]) + (str(result[i]), int(hg[i]), int(ag[i]), ["c1", "c2"][i % 2])
            for i in range(n)]
    schema = ", ".join(f"{f} bigint" for f in FEATURES) + ", result string, home_goals int, away_goals int, grp string"
    df = spark.createDataFrame(rows, schema)
    return df, feats.astype(float), result, hg.astype(float), ag.astype(float)


def standardize(x):
    sd = x.std(0)
    sd[sd == 0] = 1
    return (x - x.mean(0)) / sd


def test_scaler_values(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "a bigint, b bigint")
    stats = split.scaler_stats(df, ("a", "b"))
    z = split.standardized(df, stats, ("a", "b")).orderBy("a").collect()
    assert [round(r["z1"], 4) for r in z] == [-1.2247, 0.0, 1.2247]
    assert [r["z2"] for r in z] == [0.0, 0.0, 0.0]


def test_result_model_matches_brute_force(training):
    df, x, result, _, _ = training
    stats = split.scaler_stats(df)
    model = models.fit_result_model(df, stats, df.count())
    got = {(c, t): v for c, t, v in models.result_coefficients(model)}
    th = newton_logistic(standardize(x), np.array([RESULT_CLASSES.index(r) for r in result]))
    for k, c in enumerate(RESULT_CLASSES):
        assert got[(c, "intercept")] == pytest.approx(th[k, 0], rel=1e-3, abs=1e-5)
        for j, f in enumerate(FEATURES):
            assert got[(c, f)] == pytest.approx(th[k, j + 1], rel=1e-3, abs=1e-5)


def test_goal_models_match_brute_force(training):
    df, x, _, hg, ag = training
    stats = split.scaler_stats(df)
    model = models.fit_goal_models(df, stats, hg.mean(), ag.mean())
    got = {(s, t): v for s, t, v in models.goal_coefficients(model)}
    for side, y in (("home", hg), ("away", ag)):
        b = newton_poisson(standardize(x), y)
        assert got[(side, "intercept")] == pytest.approx(b[0], rel=1e-3, abs=1e-5)
        for j, f in enumerate(FEATURES):
            assert got[(side, f)] == pytest.approx(b[j + 1], rel=1e-3, abs=1e-5)


def test_saved_models_score_identically(spark, training):
    df, *_ = training
    stats = split.scaler_stats(df)
    model = models.fit_result_model(df, stats, df.count())
    from formline.sources.store import TableStore

    store = TableStore.for_job(spark, "test_model_roundtrip")
    path = models.save(model, store.new_path("result_model"))
    before = models.score_results(model, df).select("p_home", "p_draw", "p_away").collect()
    after = models.score_results(models.load(path), df).select("p_home", "p_draw", "p_away").collect()
    assert before == after
    assert all(abs(r["p_home"] + r["p_draw"] + r["p_away"] - 1) < 1e-9 for r in after)


def test_reload_check_notices_an_altered_saved_model(spark, data_root, monkeypatch):
    from formline.operators import models
    from formline.plans import training

    save = models.save

    def lossy(model, path):
        """Saves the result model with one feature's scaling changed, as a faulty writer might."""
        stage = model.stages[0]
        if "rz1" in stage.getStatement():
            changed = stage.copy().setStatement(stage.getStatement().replace(" AS rz1", " * 2 AS rz1"))
            model = type(model)([changed, *model.stages[1:]])
        return save(model, path)

    monkeypatch.setattr(models, "save", lossy)
    with pytest.raises(AssertionError, match="score differently"):
        training.model_save_reload(spark, f"{data_root}/sf0.001")
    monkeypatch.setattr(models, "save", save)
    assert training.model_save_reload(spark, f"{data_root}/sf0.001").count() > 0
