"""Model jobs checked without SQL: the isolation forest against a plain
Python walk of its node table, the approximate jobs against their exact
versions, and the forecaster by held-out accuracy on series it builds."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendscope.functions import quantiles
from spendscope.operators import anomalies, forecasting, iforest, reports, spend
from spendscope.plans import anomaly, forecast, reporting
from spendscope.schemas import MODEL_FEATURES


def _vectors(spark, n=300, seed=7):
    """Built vectors: a tight cloud, one far point, exact repeats of one
    row and a feature that never varies."""
    rng = np.random.default_rng(seed)
    x = rng.normal(0.0, 1.0, size=(n, len(MODEL_FEATURES)))
    x[0] = 25.0
    x[1] = x[2] = x[3] = x[4]
    x[:, 3] = 2.5
    pdf = pd.DataFrame(x, columns=MODEL_FEATURES)
    pdf.insert(0, "resource_id", [f"r{i:04d}" for i in range(n)])
    return spark.createDataFrame(pdf)


def _walk(nodes: pd.DataFrame, row: np.ndarray) -> float:
    by_key = {(int(r.tree_id), int(r.node)): r for r in nodes.itertuples()}
    psi = int(nodes["psi"].iloc[0])
    paths = []
    for t in sorted(nodes["tree_id"].unique()):
        k = 0
        while True:
            r = by_key[(int(t), k)]
            if r.feature < 0:
                paths.append(r.path)
                break
            k = 2 * k + (2 if row[r.feature] > r.threshold else 1)
    return -(2.0 ** (-np.mean(paths) / iforest.average_path(psi)))


def test_forest_scores_match_a_plain_walk(spark):
    vec = _vectors(spark)
    nodes = iforest.fit_forest(vec, n_trees=20, sample_size=64).cache()
    npdf = nodes.toPandas()
    assert sorted(npdf["tree_id"].unique()) == list(range(20))
    assert (npdf.groupby("tree_id")["size"].max() == 64).all()
    got = {r["resource_id"]: r["raw_score"] for r in iforest.score_forest(vec, nodes).collect()}
    pdf = vec.toPandas()
    for row in pdf.itertuples(index=False):
        want = _walk(npdf, np.array(row[1:], dtype=float))
        assert got[row.resource_id] == pytest.approx(want, rel=1e-12)
    assert min(got, key=got.get) == "r0000"


def test_forest_is_seeded_and_partition_independent(spark):
    vec = _vectors(spark)
    a = iforest.fit_forest(vec, n_trees=10, sample_size=32)
    b = iforest.fit_forest(vec.repartition(5), n_trees=10, sample_size=32)
    key = ["tree_id", "node"]
    pa = a.toPandas().sort_values(key).reset_index(drop=True)
    pb = b.toPandas().sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(pa, pb)
    s1 = iforest.score_forest(vec, a).orderBy("resource_id").toPandas()
    s2 = iforest.score_forest(vec.repartition(7), a).orderBy("resource_id").toPandas()
    pd.testing.assert_frame_equal(s1, s2)


def test_forest_on_fewer_rows_than_the_sample(spark):
    vec = _vectors(spark, n=5)
    nodes = iforest.fit_forest(vec, n_trees=4, sample_size=256)
    assert set(nodes.toPandas()["psi"]) == {5}
    scores = iforest.score_forest(vec, nodes).collect()
    assert len(scores) == 5 and all(-1.0 <= r["raw_score"] < 0 for r in scores)


def test_normalised_scores_span_zero_to_one(spark):
    raw = iforest.score_forest(_vectors(spark), iforest.fit_forest(_vectors(spark), n_trees=20, sample_size=64))
    out = anomalies.normalise_scores(raw).toPandas()
    assert out["anomaly_score"].min() == pytest.approx(0.0)
    assert out["anomaly_score"].max() == pytest.approx(1.0)
    assert out.loc[out["resource_id"] == "r0000", "is_anomaly"].item()


def test_approximate_monthly_summary_is_close(spark, sf001):
    exact = {tuple(r[:5]): r for r in reporting.monthly_summary(spark, sf001).collect()}
    approx = reporting.monthly_summary_approx(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[tuple(r[:5])]
        assert r["total_cost"] == e["total_cost"]
        assert abs(r["active_resources"] - e["active_resources"]) <= max(1, 0.02 * e["active_resources"])


def test_approximate_scaler_is_close(spark, sf001):
    vec = anomaly.vectors(spark, sf001).cache()
    exact = anomalies.scaler_stats(vec).toPandas().set_index("feature")
    approx = anomalies.scaler_stats(vec, exact=False).toPandas().set_index("feature")
    for f in exact.index:
        col = vec.select(F.col(f).cast("double")).toPandas()[f].dropna().sort_values().to_numpy()
        for q in ["q1", "median", "q3"]:
            if np.isnan(exact.loc[f, q]):
                continue
            # rank of the approximate value within 1% of the rows of the exact one
            rank = lambda v: np.searchsorted(col, v, side="right")
            assert abs(rank(approx.loc[f, q]) - rank(exact.loc[f, q])) <= max(1, math.ceil(0.01 * len(col)))


def _series(days: int, seed: int = 3) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    start = dt.date(2024, 1, 1)
    ds = [start + dt.timedelta(days=i) for i in range(days)]
    t = np.arange(days, dtype=float)
    y = 100.0 + 0.2 * t + 15.0 * (np.array([d.weekday() for d in ds]) >= 5) + rng.normal(0, 2.0, days)
    return pd.DataFrame({"level": "company", "company": "acme", "service": "ALL", "key": "acme", "ds": ds, "y": y})


def test_forecaster_held_out_accuracy():
    full = _series(400)
    train, test = full.iloc[:370], full.iloc[370:]
    out = forecasting.forecast_series(train, horizon=30)
    rows = out[out["kind"] == "row"]
    future = rows[rows["is_forecast"].astype(bool)]
    assert len(future) == 30
    assert list(future["date"]) == list(test["ds"])
    mape = np.mean(np.abs(future["yhat"].to_numpy() - test["y"].to_numpy()) / test["y"].to_numpy())
    assert mape < 0.05
    assert (rows["yhat_lower"] <= rows["yhat"]).all() and (rows["yhat"] <= rows["yhat_upper"]).all()
    inside = ((test["y"].to_numpy() >= future["yhat_lower"].to_numpy()) & (test["y"].to_numpy() <= future["yhat_upper"].to_numpy())).mean()
    assert inside >= 0.7


def test_forecaster_skips_and_flags_bad_series(spark):
    one = _series(1)
    assert forecasting.forecast_series(one, horizon=5)["status"].tolist() == ["skipped"]
    two = _series(2)
    res = forecasting.forecast_series(two, horizon=5)
    assert res[res["kind"] == "status"]["status"].item() == "fitted"
    series = spark.createDataFrame(pd.concat([_series(60), one.assign(company="tiny", key="tiny")]))
    status = {r["company"]: r["status"] for r in forecasting.fit_status(forecasting.fit_series(series, 2)).collect()}
    assert status == {"acme": "fitted", "tiny": "skipped"}


def test_budget_alerts_follow_the_forecast(spark):
    series = spark.createDataFrame(_series(200))
    forecasts = forecasting.forecast_rows(forecasting.fit_series(series, 2))
    per_series = forecasts.groupBy("key").agg(F.count_if("is_forecast").alias("n")).collect()
    assert [(r["key"], r["n"]) for r in per_series] == [("acme", forecasting.HORIZON_DAYS)]
    monthly = spend.monthly_forecast(forecasts)
    baseline = spend.budget_baseline(forecasts)
    alerts = spend.budget_alerts(monthly, baseline, factor=0.0).collect()
    first_month = monthly.agg(F.min("month")).first()[0]
    assert [(r["company"], r["alert_month"]) for r in alerts] == [("acme", first_month)]
    assert spend.budget_alerts(monthly, baseline, factor=1e9).count() == 0


def _forecast_frame(spark, history, future):
    rows = []
    day = dt.date(2025, 7, 1) - dt.timedelta(days=len(history))
    for i, v in enumerate(history + future):
        rows.append((day + dt.timedelta(days=i), float(v), i >= len(history)))
    pdf = pd.DataFrame(rows, columns=["date", "forecast_cost", "is_forecast"])
    pdf = pdf.assign(level="company", company="acme", service="ALL", key="acme")
    return spark.createDataFrame(pdf)


def test_budget_alert_at_the_first_month_over_the_baseline(spark):
    future = [11] * 31 + [12] * 31 + [20] * 30
    forecasts = _forecast_frame(spark, [10] * 90, future)
    alerts = spend.budget_alerts(spend.monthly_forecast(forecasts), spend.budget_baseline(forecasts)).collect()
    assert [tuple(r) for r in alerts] == [("acme", "2025-08", 372.0, 300.0, 24.0)]


def test_budget_alert_with_a_zero_baseline(spark):
    forecasts = _forecast_frame(spark, [0] * 90, [0] * 31 + [1] * 31)
    alerts = spend.budget_alerts(spend.monthly_forecast(forecasts), spend.budget_baseline(forecasts)).collect()
    assert [tuple(r) for r in alerts] == [("acme", "2025-08", 31.0, 0.0, None)]


def test_backtest_scores_held_out_days(spark):
    full = _series(400)
    short = _series(1).assign(company="tiny", key="tiny")
    series = spark.createDataFrame(pd.concat([full, short]))
    rows = {r["company"]: r for r in forecasting.backtest(series, holdout_days=30, partitions=2).collect()}
    acme = rows["acme"]
    assert acme["held_out_days"] == 30 and acme["predicted_days"] == 30
    train, test = full.iloc[:370], full.iloc[370:]
    want = forecasting.forecast_series(train, horizon=30)
    want = want[(want["kind"] == "row") & want["is_forecast"].astype(bool)]
    mae = np.mean(np.abs(want["yhat"].to_numpy() - test["y"].to_numpy()))
    assert acme["mae"] == pytest.approx(round(mae, 4), abs=1e-4)
    assert acme["mape"] < 0.05 and acme["coverage"] >= 0.7
    assert rows["tiny"]["predicted_days"] == 0 and rows["tiny"]["mae"] is None


@pytest.mark.parametrize("history", [60, 180, 400])
def test_intervals_hold_nine_in_ten_later_days(history):
    """Made-up spend with a drifting level, weekly rhythm and noise."""
    held = []
    for seed in range(40):
        draw = np.random.default_rng(seed)
        level = 100 + np.cumsum(draw.normal(0, 0.4, history + 30))
        y = level * (1 + 0.1 * np.sin(np.arange(history + 30) * 2 * np.pi / 7)) + draw.normal(0, 4, history + 30)
        days = pd.date_range("2024-01-01", periods=history + 30).date
        past = pd.DataFrame({"level": "company", "company": str(seed), "service": "ALL", "key": str(seed), "ds": days[:history], "y": y[:history]})
        out = forecasting.forecast_series(past, horizon=30)
        later = out[out["is_forecast"] == True]
        held.append(np.mean((y[history:] >= later["yhat_lower"]) & (y[history:] <= later["yhat_upper"])))
    assert 0.8 <= np.mean(held) <= 0.99


def test_published_intervals_are_ordered_and_hold_history(spark, sf0001):
    rows = forecast.forecast_intervals(spark, sf0001).collect()
    assert rows and all(r["ordered"] and r["mean_width"] > 0 for r in rows)
    # Spend near the fourth decimal is rounded into its interval.
    assert all(0.8 <= r["coverage"] <= 0.97 for r in rows if r["points"] >= 60 and r["mean_width"] > 0.01)


def test_watchlist_has_the_flagged_resources_and_their_savings(spark, sf0001):
    rows = anomaly.anomaly_watchlist(spark, sf0001).collect()
    flagged = {r["resource_id"]: r["anomaly_score"] for r in anomaly.score_saved_model(spark, sf0001).where("is_anomaly = 1").collect()}
    assert rows and {r["resource_id"]: r["anomaly_score"] for r in rows} == flagged
    savings = {r["resource_id"]: r["s"] for r in reporting.waste_summary(spark, sf0001).groupBy("resource_id").agg(F.sum("est_monthly_savings").alias("s")).collect()}
    assert all(r["est_monthly_savings"] == pytest.approx(savings.get(r["resource_id"]) or 0.0, abs=0.01) for r in rows)
    assert [r["anomaly_score"] for r in rows] == sorted((r["anomaly_score"] for r in rows), reverse=True)


def test_saved_model_scores_match_the_fitting_run(spark, sf0001):
    import tempfile

    from spendscope.sources import store

    root = tempfile.mkdtemp(prefix="model-test-")
    vec = store.publish(anomaly.vectors(spark, sf0001), root, "resource_vectors")
    fitted = {r["resource_id"]: (r["anomaly_score"], r["is_anomaly"]) for r in anomaly.detect(vec, root).collect()}
    forest_version = store.current_version(spark, root, anomaly.MODEL_TABLE)
    again = {r["resource_id"]: (r["anomaly_score"], r["is_anomaly"])
             for r in anomaly.score_with_saved_model(vec, root).collect()}
    assert again == fitted
    assert store.current_version(spark, root, anomaly.MODEL_TABLE) == forest_version


def test_forecasts_do_not_depend_on_partitioning(spark):
    pdf = pd.concat([_series(120), _series(90, seed=5).assign(company="beta", key="beta")])
    series = spark.createDataFrame(pdf)
    cols = ["company", "date", "forecast_cost", "forecast_lower", "forecast_upper"]
    a = forecasting.forecast_rows(forecasting.fit_series(series, 2)).select(*cols).orderBy("company", "date").toPandas()
    b = forecasting.forecast_rows(forecasting.fit_series(series.repartition(5), 3)).select(*cols).orderBy(
        "company", "date").toPandas()
    pd.testing.assert_frame_equal(a, b)


@pytest.mark.parametrize("n", [1, 2, 3, 6, 7, 40, 102, 499, 1003])
def test_quantiles_equal_numpy(spark, n):
    draw = np.random.default_rng(n)
    pdf = pd.DataFrame({"plain": draw.normal(size=n), "ties": draw.integers(0, 4, n).astype(float)})
    gaps = pdf["plain"].where(draw.random(n) < 0.7)
    df = spark.createDataFrame(pdf.assign(gaps=gaps)).replace(float("nan"), None)
    probs = [0.25, 0.5, 0.75]
    for found in (
        quantiles.exact_quantiles(df, ["plain", "ties", "gaps"], probs),
        quantiles.approximate_quantiles(df, ["plain", "ties", "gaps"], probs, 100_000),
    ):
        for name, values in (("plain", pdf["plain"]), ("ties", pdf["ties"]), ("gaps", gaps.dropna())):
            assert found[name]["count"] == len(values)
            if len(values):
                assert [found[name][p] for p in probs] == pytest.approx(np.quantile(values, probs).tolist())


def test_each_tree_draws_its_own_sample(spark, monkeypatch):
    def listed(features, seed, psi):
        """One node row per sampled resource in place of a tree."""
        def rows(pdf):
            out = pd.DataFrame(0, index=range(len(pdf)), columns=[c.split()[0] for c in iforest.NODE_SCHEMA.split(", ")])
            return out.assign(tree_id=pdf["tree_id"].to_numpy(), node=pdf["resource_id"].str[1:].astype(int).to_numpy())
        return rows

    monkeypatch.setattr(iforest, "_tree_grower", listed)
    rows = iforest.fit_forest(_vectors(spark, 512)).toPandas()
    seen = rows.groupby("tree_id")["node"].apply(frozenset)
    assert len(seen) == len(set(seen)) == 200 and all(len(s) == 256 for s in seen)


def test_saved_model_is_one_unit(spark, sf0001):
    anomaly.detect_anomalies(spark, sf0001)
    before = anomaly.score_saved_model(spark, sf0001).orderBy("resource_id").collect()
    anomaly.scaler_stats(spark, sf0001)
    assert anomaly.score_saved_model(spark, sf0001).orderBy("resource_id").collect() == before


def test_a_first_model_scores_the_vectors_it_was_fitted_on(spark, sf0001, tmp_path, monkeypatch):
    built = []

    def vectors(*args, made=anomaly.vectors):
        built.append(args)
        return made(*args)

    monkeypatch.setattr(anomaly, "vectors", vectors)
    monkeypatch.setattr(anomaly.store, "dataset_root", lambda *_: str(tmp_path))
    scores = anomaly.score_saved_model(spark, sf0001)
    assert scores.count() == anomaly.store.read_published(spark, str(tmp_path), "resource_vectors").count() > 0
    assert len(built) == 1
