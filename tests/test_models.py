import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import boosting, training
from shelfwise.plans import models
from shelfwise.session import ship_package
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_registry_upsert_matches_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    first = models.upsert_model_registry(spark, root)
    assert_matches_sql(first, root, models.UPSERT_MODEL_REGISTRY_SQL)
    again = models.upsert_model_registry(spark, root)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_stale_models_match_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_matches_sql(models.stale_models_report(spark, root), root, models.STALE_MODELS_REPORT_SQL)


def _planted_series(days=300, seed=7):
    """A made-up daily series with a weekday effect, a promotion lift and noise."""
    rng = np.random.default_rng(seed)
    start = dt.date(2024, 1, 1)
    rows, qty = [], []
    for i in range(days):
        d = start + dt.timedelta(days=i)
        dow = d.isoweekday()
        promo = 1.0 if (i // 10) % 4 == 0 else 0.0
        q = 10 + 6 * (dow >= 6) + 8 * promo + rng.normal(0, 1)
        qty.append(q)
        lag1 = qty[-2] if i >= 1 else 0.0
        lag7 = qty[-8] if i >= 7 else 0.0
        avg7 = float(np.mean(qty[max(0, i - 7) : i])) if i >= 1 else 0.0
        rows.append(("S1", "K1", d, float(q), lag1, lag7, avg7, float(dow), 0.0, promo))
    return rows


def test_model_beats_trailing_mean_on_holdout(spark):
    ship_package(spark)
    rows = _planted_series()
    cols = "store_id string, sku_id string, d date, y double, x1 double, x2 double, x3 double, x4 double, x5 double, x6 double"
    train, test = rows[:240], rows[240:]
    fitted = training.fit_per_series(spark, spark.createDataFrame(train, cols)).collect()
    assert fitted[0].status == "saved"
    model = boosting.from_bytes(fitted[0].model)
    X = np.array([r[4:] for r in test])
    y = np.array([r[3] for r in test])
    model_mae = np.mean(np.abs(boosting.predict(model, X) - y))
    baseline_mae = np.mean(np.abs(X[:, 2] - y))
    assert model_mae < 0.6 * baseline_mae


def test_fit_is_repeatable_and_round_trips(spark):
    ship_package(spark)
    cols = "store_id string, sku_id string, d date, y double, x1 double, x2 double, x3 double, x4 double, x5 double, x6 double"
    df = spark.createDataFrame(_planted_series(120), cols)
    a = training.fit_per_series(spark, df).collect()[0].model
    b = training.fit_per_series(spark, df.orderBy(F.desc("d")).repartition(3)).collect()[0].model
    X = np.array([r[4:] for r in _planted_series(120)])
    assert np.array_equal(boosting.predict(boosting.from_bytes(a), X), boosting.predict(boosting.from_bytes(b), X))
    rebuilt = boosting.from_bytes(boosting.to_bytes(boosting.from_bytes(a)))
    assert np.array_equal(boosting.predict(rebuilt, X), boosting.predict(boosting.from_bytes(a), X))


def test_failing_series_is_isolated(spark):
    ship_package(spark)
    cols = "store_id string, sku_id string, d date, y double, x1 double, x2 double, x3 double, x4 double, x5 double, x6 double"
    good = _planted_series(40)
    other = [("S2", "K2", *r[2:]) for r in _planted_series(40, seed=3)]
    df = spark.createDataFrame(good + other, cols)
    out = {(r.store_id, r.sku_id): r for r in training.fit_per_series(spark, df, fail_series=[("S2", "K2")]).collect()}
    assert out[("S1", "K1")].status == "saved" and out[("S1", "K1")].error is None
    assert out[("S2", "K2")].status == "error" and "refused" in out[("S2", "K2")].error
    assert out[("S2", "K2")].model is None


def test_registry_keeps_creation_times(spark):
    # Made-up registry: A new, B registered before, C registered and not saved.
    t0, t1 = "2025-06-01 02:00:00", "2025-07-01 02:00:00"
    reg = spark.createDataFrame(
        [("B", "k", "old/B", dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1, 2)),
         ("C", "k", "old/C", dt.datetime(2025, 2, 1), dt.datetime(2025, 6, 1, 2))],
        "store_id string, sku_id string, model_uri string, created_at timestamp_ntz, updated_at timestamp_ntz",
    )
    saved = spark.createDataFrame([("A", "k"), ("B", "k")], "store_id string, sku_id string")
    out = {r.store_id: r for r in training.upsert_registry(reg, saved, t1).collect()}
    assert out["A"].created_at == out["A"].updated_at == dt.datetime(2025, 7, 1, 2)
    assert out["B"].created_at == dt.datetime(2025, 1, 1) and out["B"].updated_at == dt.datetime(2025, 7, 1, 2)
    assert out["B"].model_uri == "models/demand/B__k.pkl"
    assert out["C"].model_uri == "old/C" and out["C"].updated_at == dt.datetime(2025, 6, 1, 2)
    assert t0


def test_training_run_counts_and_registry(spark, small):
    results = models.train_demand_models(spark, small)
    eligible = models.features.eligible_series(models._features(models.tables(spark, small)), 30)
    assert results.count() == eligible.count()
    summary = models.training_summary(results).first()
    assert summary.saved + summary.errors == eligible.count()
    registry = models.current_registry(spark, small)
    assert registry.count() == registry.select("store_id", "sku_id").distinct().count()
    rerun = models.train_demand_models(spark, small)
    assert models.current_registry(spark, small).count() == registry.count()
    assert rerun.count() == results.count()
    forecast = models.forecast_next_day(spark, small)
    assert forecast.where(F.col("forecast") < 0).count() == 0
    assert forecast.where(F.col("method") == "model").count() == summary.saved


def test_models_are_served_the_mean_they_learned_from(spark, small, monkeypatch):
    # Stand-in for the stored models: the forecast shows the trailing mean they are given.
    monkeypatch.setattr(models.training, "predict_model", lambda model, *xs: xs[2])
    served = {(r.store_id, r.sku_id): r for r in models.forecast_next_day(spark, small).collect()}
    rows = {}
    for r in models._features(models.tables(spark, small)).where("d <= '2025-06-30'").select("store_id", "sku_id", "d", "qty").distinct().collect():
        rows.setdefault((r.store_id, r.sku_id), []).append((r.d, float(r.qty)))
    repeated = models._features(models.tables(spark, small)).groupBy("store_id", "sku_id", "d").count().where("count > 1 and d > '2025-05-01'")
    skip = {(r.store_id, r.sku_id) for r in repeated.collect()}
    checked = 0
    for key, row in served.items():
        if key in skip:
            continue
        last = [q for _, q in sorted(rows[key])[-7:]]
        mean = sum(last) / len(last)
        six = last[-6:]
        expected = (sum(six) + mean) / (len(six) + 1) if row.method == "model" else mean
        assert abs(row.forecast - max(expected, 0.0)) < 1e-9
        checked += row.method == "model"
    assert checked


def test_backtest_on_planted_series(spark):
    ship_package(spark)
    cols = "store_id string, sku_id string, d date, y double, x1 double, x2 double, x3 double, x4 double, x5 double, x6 double"
    df = spark.createDataFrame(_planted_series(300), cols)
    out = training.backtest_per_series(spark, df, "2024-09-27").collect()[0]
    assert out.n_train == 270 and out.n_test == 30 and out.error is None
    assert out.model_mae < 0.6 * out.baseline_mae


def test_backtest_leaves_out_one_sided_series_without_a_join(spark):
    # Made-up series: K1 has days on both sides of the cutoff, K2 only before and K3 only after it.
    days = _planted_series(60)
    rows = days + [("S1", "K2", *r[2:]) for r in days[:40]] + [("S1", "K3", *r[2:]) for r in days[50:]]
    cols = "store_id string, sku_id string, d date, y double, x1 double, x2 double, x3 double, x4 double, x5 double, x6 double"
    found = training.backtest_per_series(spark, spark.createDataFrame(rows, cols), days[45][2])
    assert [(r.sku_id, r.n_train, r.n_test) for r in found.collect()] == [("K1", 45, 15)]
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_backtest_job_runs(spark, small):
    rows = models.model_backtest(spark, small).collect()
    assert rows and all(r.error is None and r.n_test > 0 and r.model_mae >= 0 for r in rows)


def test_series_fitted_together_equal_those_fitted_alone():
    # Made-up series of different lengths and numbers of different values.
    rng = np.random.default_rng(5)
    data = [(np.round(rng.normal(size=(n, 6)), digits), rng.normal(size=n)) for n, digits in ((90, 0), (1, 1), (200, 2), (40, 0))]
    for (X, _), model in zip(data, boosting.fit_many(data, n_trees=20)):
        alone = boosting.fit(*data[[d[0] is X for d in data].index(True)], n_trees=20)
        assert all(np.array_equal(model[part], alone[part]) for part in alone)


def test_stored_models_hold_only_what_forecasts_read():
    rng = np.random.default_rng(11)
    # Made-up inputs; the last two never change, as for a series without promotions.
    X = np.column_stack([rng.integers(0, 20, (150, 4)), np.ones((150, 2))]).astype(float)
    y = X[:, 0] + rng.normal(size=150)
    model = boosting.fit(X, y, n_trees=20)
    inner = model["feature"] >= 0
    assert inner.any() and not model["value"][inner].any()
    shorter = boosting.fit(X[:, :4], y, n_trees=20)
    assert all(np.array_equal(model[part], shorter[part]) for part in model)


def test_series_longer_than_a_batch_stay_whole():
    rows = [(name, "K1", *r[2:]) for name, days in (("S1", 50), ("S2", 7), ("S3", 1)) for r in _planted_series(days)]
    frame = pd.DataFrame(rows, columns=["store_id", "sku_id", "d", "y", *training.INPUTS])
    for size in (1, 20, 57, 100):
        lists = training._series_in_batches(frame[i : i + size] for i in range(0, len(frame), size))
        assert [(one["store_id"].iloc[0], len(one)) for series in lists for one in series] == [("S1", 50), ("S2", 7), ("S3", 1)]


def test_prediction_walks_all_trees_at_once():
    class Counted(np.ndarray):
        reads = 0

        def __getitem__(self, at):
            Counted.reads += 1
            return np.asarray(self)[at]

    rng = np.random.default_rng(3)
    X = rng.integers(0, 30, (400, 6)).astype(float)
    model = boosting.fit(X, X[:, 0] + rng.normal(size=400), n_trees=50, max_depth=4)
    # One tree after the other, one row at a time.
    expected = []
    for row in X:
        total = float(model["base"][0])
        for feature, threshold, value in zip(model["feature"], model["threshold"], model["value"]):
            node = 0
            while feature[node] >= 0:
                node = 2 * node + 1 + (row[feature[node]] >= threshold[node])
            total += value[node]
        expected.append(total)
    assert np.array_equal(boosting.predict(model, X), expected)
    assert np.array_equal(boosting.predict(model, np.tile(X, (5, 1))), np.tile(expected, 5))
    counted = {**model, "feature": model["feature"].view(Counted)}
    assert boosting.predict(counted, X[:1])[0] == expected[0]
    assert Counted.reads <= 5
    assert boosting.predict(model, X[:0]).size == 0
