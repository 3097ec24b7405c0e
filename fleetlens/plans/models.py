"""Learned estimates: electric range for unresearched vehicles, resale price for unreported
title sales.

Range follows make, model, year and type closely, so it is estimated by hierarchical group
means with shrinkage: the mean of the most specific group seen in training, pulled toward its
parent group's estimate in proportion to how few vehicles support it. Fitting is one grouped
aggregation per level; predicting is a join per level against those (small) tables.

Resale price is fitted with Spark ML's linear regression on one-hot make, model year, odometer
(with a flag for a missing reading) and transaction date. The normal equations are summed in
one distributed pass, whatever the number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import schema
from fleetlens.plans.activity import of_types

# Level tables up to this many rows are broadcast to the rows being predicted.
MAX_BROADCAST_GROUPS = 1_000_000


def holdout_flag(key: Column, folds: int = 5) -> Column:
    """A deterministic 1-in-``folds`` split on a key, for held-out evaluation."""
    return F.pmod(F.xxhash64(key), F.lit(folds)) == 0


@dataclass
class BackoffMeans:
    """Group means over nested key levels (most specific first), each shrunk toward the
    estimate of the next coarser level with strength ``strength`` (in rows)."""

    levels: list[list[str]]
    target: str
    strength: float = 5.0
    tables: list[DataFrame] | None = None
    overall: float | None = None

    def fit(self, train: DataFrame) -> "BackoffMeans":
        from fleetlens.session import shared_dir

        shared_dir(train.sparkSession)
        y = F.col(self.target).cast("double")
        self.overall = train.agg(F.avg(y)).first()[0]
        self.tables = []
        for i, keys in enumerate(self.levels):
            t = train.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"_n{i}"), F.avg(y).alias(f"_m{i}"))
            # Stored in the shared checkpoint folder: predictions re-read the fitted tables
            # instead of re-aggregating the training rows after a lost executor.
            self.tables.append(t.checkpoint())
        return self

    def transform(self, rows: DataFrame, out: str = "prediction") -> DataFrame:
        if self.tables is None:
            raise RuntimeError("fit the model first")
        df = rows
        for i, (keys, table) in enumerate(zip(self.levels, self.tables)):
            renamed = table.select(*[F.col(k).alias(f"_k{i}_{k}") for k in keys], f"_n{i}", f"_m{i}")
            if renamed.limit(MAX_BROADCAST_GROUPS + 1).count() <= MAX_BROADCAST_GROUPS:
                renamed = F.broadcast(renamed)
            cond = None
            for k in keys:
                c = F.col(k).eqNullSafe(F.col(f"_k{i}_{k}"))
                cond = c if cond is None else cond & c
            df = df.join(renamed, cond, "left").drop(*[f"_k{i}_{k}" for k in keys])
        est: Column = F.lit(float(self.overall if self.overall is not None else 0.0))
        k = F.lit(float(self.strength))
        for i in reversed(range(len(self.levels))):
            n, m = F.coalesce(F.col(f"_n{i}").cast("double"), F.lit(0.0)), F.col(f"_m{i}")
            est = F.when(m.isNull(), est).otherwise((n * m + k * est) / (n + k))
        helper = [c for i in range(len(self.levels)) for c in (f"_n{i}", f"_m{i}")]
        return df.withColumn(out, est).drop(*helper)


RANGE_LEVELS = [
    ["make", "model", "model_year", "ev_type"],
    ["make", "model", "ev_type"],
    ["make", "ev_type"],
    ["ev_type"],
]


def researched(registrations: DataFrame) -> DataFrame:
    return registrations.where(F.col("electric_range") > 0)


def fit_range_model(train: DataFrame) -> BackoffMeans:
    return BackoffMeans(RANGE_LEVELS, "electric_range").fit(train)


def range_imputation(registrations: DataFrame) -> DataFrame:
    """Estimated range of every vehicle whose range is recorded as 0 (not researched),
    learned from the researched vehicles."""
    model = fit_range_model(researched(registrations))
    todo = registrations.where(F.col("electric_range") == 0).select(
        "dol_vehicle_id", "make", "model", "model_year", "ev_type"
    )
    return model.transform(todo, "predicted_range")


# Resale price.

EPOCH_YEAR_SECONDS = 365.25 * 86_400


def _price_features(df: DataFrame) -> DataFrame:
    odometer = F.col("odometer").cast("double")
    return df.select(
        "*",
        F.coalesce(F.col("make"), F.lit("(no make)")).alias("_make"),
        F.coalesce(F.col("model_year").cast("double"), F.lit(0.0)).alias("_year"),
        F.when(F.col("model_year").isNull(), 1.0).otherwise(0.0).alias("_year_missing"),
        F.coalesce(odometer, F.lit(0.0)).alias("_odometer"),
        F.when(odometer.isNull(), 1.0).otherwise(0.0).alias("_odometer_missing"),
        (F.unix_micros("transaction_time") / F.lit(1e6 * EPOCH_YEAR_SECONDS)).alias("_t"),
    )


def title_sales(activity: DataFrame) -> DataFrame:
    return of_types(activity, schema.TRANSFER_OF_TITLE, schema.ORIGINAL_TITLE)


def fit_price_model(train: DataFrame, reg: float = 0.1) -> PipelineModel:
    stages = [
        StringIndexer(inputCol="_make", outputCol="_make_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_make_ix"], outputCols=["_make_vec"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=["_make_vec", "_year", "_year_missing", "_odometer", "_odometer_missing", "_t"],
            outputCol="_features",
        ),
        LinearRegression(
            featuresCol="_features", labelCol="_label", predictionCol="_prediction",
            regParam=reg, elasticNetParam=0.0, standardization=True, solver="auto",
        ),
    ]
    data = _price_features(train).withColumn("_label", F.col("sale_price").cast("double"))
    return Pipeline(stages=stages).fit(data)


def predict_price(model: PipelineModel, rows: DataFrame, out: str = "predicted_price") -> DataFrame:
    scored = model.transform(_price_features(rows))
    helper = ["_make", "_year", "_year_missing", "_odometer", "_odometer_missing", "_t", "_make_ix", "_make_vec", "_features"]
    return scored.withColumnRenamed("_prediction", out).drop(*helper)


def resale_price_estimates(activity: DataFrame) -> DataFrame:
    """Estimated price of every title transaction without a reported price, learned from the
    title sales with a reported price."""
    sales = title_sales(activity)
    train = sales.where(F.col("sale_price") > 0)
    todo = sales.where(F.coalesce(F.col("sale_price"), F.lit(0)) == 0)
    model = fit_price_model(train)
    return predict_price(model, todo).select(
        "activity_id", "dol_vehicle_id", "make", "model_year", "odometer", "transaction_time", "predicted_price"
    )


def mean_absolute_error(df: DataFrame, truth: str, prediction: str) -> float:
    return df.agg(F.avg(F.abs(F.col(truth) - F.col(prediction)))).first()[0]


def evaluate_range_model(registrations: DataFrame, folds: int = 5) -> dict[str, float]:
    """Held-out error of the range model against predicting the training mean."""
    rows = researched(registrations).withColumn("_hold", holdout_flag(F.col("dol_vehicle_id"), folds))
    train, test = rows.where(~F.col("_hold")), rows.where(F.col("_hold"))
    model = fit_range_model(train)
    scored = model.transform(test, "p").withColumn("b", F.lit(float(model.overall)))
    return {"mae": mean_absolute_error(scored, "electric_range", "p"), "baseline_mae": mean_absolute_error(scored, "electric_range", "b")}


def evaluate_price_model(activity: DataFrame, folds: int = 5) -> dict[str, float]:
    """Held-out error of the price model against predicting the training mean."""
    rows = title_sales(activity).where(F.col("sale_price") > 0).withColumn("_hold", holdout_flag(F.col("activity_id"), folds))
    train, test = rows.where(~F.col("_hold")), rows.where(F.col("_hold"))
    mean = train.agg(F.avg("sale_price")).first()[0]
    scored = predict_price(fit_price_model(train), test, "p").withColumn("b", F.lit(float(mean)))
    return {"mae": mean_absolute_error(scored, "sale_price", "p"), "baseline_mae": mean_absolute_error(scored, "sale_price", "b")}
