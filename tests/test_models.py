"""Learned estimates: held-out accuracy against predicting the mean, and coverage."""

from __future__ import annotations

from fleetlens import catalog
from fleetlens.plans import models
from fleetlens.sources import tables


def test_range_model_beats_mean_on_held_out_rows(spark, sf01):
    scores = models.evaluate_range_model(tables.registrations(spark, sf01))
    assert scores["mae"] < 0.5 * scores["baseline_mae"]


def test_range_estimates_cover_every_unresearched_vehicle(spark, sf01):
    out = catalog.range_imputation_model(spark, sf01)
    n_zero = tables.registrations(spark, sf01).where("electric_range = 0").count()
    assert out.count() == n_zero
    assert out.where("predicted_range IS NULL OR predicted_range <= 0").count() == 0


def test_backoff_shrinks_small_groups(spark):
    train = spark.createDataFrame([("A", 100.0)] * 10 + [("B", 0.0)] * 10 + [("C", 1000.0)], "g string, y double")
    m = models.BackoffMeans([["g"]], "y", strength=5.0).fit(train)
    got = {r.g: r.prediction for r in m.transform(spark.createDataFrame([("A",), ("C",), ("Z",)], "g string")).collect()}
    overall = (1000 + 1000) / 21
    assert abs(got["Z"] - overall) < 1e-9
    assert abs(got["C"] - (1000 + 5 * overall) / 6) < 1e-9
    assert abs(got["A"] - (1000 + 5 * overall) / 15) < 1e-9


def test_price_model_is_no_worse_than_mean(spark, sf01):
    scores = models.evaluate_price_model(tables.registration_activity(spark, sf01))
    assert scores["mae"] <= 1.05 * scores["baseline_mae"]


def test_price_estimates_cover_unreported_sales(spark, sf01):
    out = catalog.resale_price_model(spark, sf01)
    assert out.count() > 0 and out.where("predicted_price IS NULL").count() == 0
