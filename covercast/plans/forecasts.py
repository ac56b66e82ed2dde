"""Forecast jobs: baselines, tree models, nearest neighbours, ensembles and
blends, with their training errors.

Each public ``(spark, root)`` function returns a DataFrame. Jobs that write
files take an optional ``out_dir``; without one they write under a fresh
folder inside the shared folder named by ``spark.checkpoint.dir``.

Model jobs write the feature table once to the shared folder and fit and score
from it, so the feature joins run once per job, later steps read only the
columns they need, and a lost executor costs no more than reading again.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.functions.columns import (
    date_token_of_id,
    log_target,
    restore_target,
    strict_iso_date,
    underscore_count,
)
from covercast.operators import blend, knn, models, profile, stats, visits
from covercast.plans.features import base_features, extended_features
from covercast.schemas import DEFAULT_YEARS, base_feature_names, extended_feature_names
from covercast.session import checkpointed, new_run_dir, side_by_side, stored
from covercast.sources.tables import Inputs, load_inputs, read_table
from covercast.sources.text import read_forecast, write_feature_tables, write_forecast, write_text


# ---------------------------------------------------------------- request checks and baselines

def submission_id_check(spark: SparkSession, root: str) -> DataFrame:
    """Request ids that do not split into a store and a valid date, with the
    first failing reason: null_id, no_date (fewer than two underscores) or
    bad_date (third token not a yyyy-MM-dd date)."""
    sub = read_table(spark, root, "sample_submission")
    i = F.col("id")
    reason = (
        F.when(i.isNull(), "null_id")
        .when(underscore_count(i) < 2, "no_date")
        .when(strict_iso_date(date_token_of_id(i)).isNull(), "bad_date")
    )
    return sub.select("id", reason.alias("reason")).where(F.col("reason").isNotNull())


def weekday_mean_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each requested store-day gets its store's mean kept visitors on that
    weekday, 0 without history."""
    history = read_table(spark, root, "air_visit_data")
    req = profile.split_request(read_table(spark, root, "sample_submission")).withColumn("dow", F.weekday("visit_date"))
    means = stats.weekday_visit_stats(history, prefix="week_").select("air_store_id", "dow", "week_mean_visitors")
    return req.join(means, ["air_store_id", "dow"], "left").select(
        "id", F.coalesce("week_mean_visitors", F.lit(0.0)).alias("visitors")
    )


def store_median_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each requested store-day gets its store's exact median of kept daily
    visitors over all history, 0 without history."""
    history = read_table(spark, root, "air_visit_data")
    req = profile.split_request(read_table(spark, root, "sample_submission"))
    medians = stats.store_visit_stats(history).select("air_store_id", "all_median_visitors")
    return req.join(medians, "air_store_id", "left").select(
        "id", F.coalesce("all_median_visitors", F.lit(0.0)).alias("visitors")
    )


def weekday_mean_training_error(spark: SparkSession, root: str) -> DataFrame:
    """Training error of the weekday-mean baseline on the log scale; stores
    outside the request are predicted as 0 visitors."""
    history = read_table(spark, root, "air_visit_data")
    sub = read_table(spark, root, "sample_submission")
    labels = visits.training_labels(history).withColumn("dow", F.weekday("visit_date"))
    prof = profile.store_weekday_profile(history, sub).select("air_store_id", "dow", "week_mean_visitors")
    scored = labels.join(prof, ["air_store_id", "dow"], "left").select(
        "label", log_target(F.coalesce("week_mean_visitors", F.lit(0.0))).alias("prediction")
    )
    return models.training_error(scored, "weekday_mean").select("n_rows", "rmsle")


def blend_forecasts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Arithmetic, geometric and harmonic means of the weekday-mean and
    store-median baselines; each mean is also written as its own forecast
    (``<out_dir>/arithmetic`` ...)."""
    out = out_dir or new_run_dir(spark, "blend_forecasts")
    blended = checkpointed(blend.blend_forecasts(weekday_mean_forecast(spark, root), store_median_forecast(spark, root)))
    for mean in ("arithmetic", "geometric", "harmonic"):
        write_forecast(blended.select("id", F.col(mean).alias("visitors")), f"{out}/{mean}")
    return blended


def blend_saved_forecasts(spark: SparkSession, x_path: str, y_path: str, out_dir: str | None = None) -> DataFrame:
    """Blend any two forecasts saved as headered text.

    Each mean is saved as a forecast of its own (``<out_dir>/arithmetic`` ...).
    Returns what the three files hold, tagged by ``blend``."""
    out = out_dir or new_run_dir(spark, "blend_saved_forecasts")
    blended = checkpointed(blend.blend_forecasts(read_forecast(spark, x_path), read_forecast(spark, y_path)))
    saved = None
    for mean in ("arithmetic", "geometric", "harmonic"):
        write_forecast(blended.select("id", F.col(mean).alias("visitors")), f"{out}/{mean}")
        one = read_forecast(spark, f"{out}/{mean}").select(F.lit(mean).alias("blend"), "id", "visitors")
        saved = one if saved is None else saved.unionByName(one)
    return saved


def average_model_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Log-space average of the two baseline forecasts, back to visitors."""
    a = blend.as_log_prediction(weekday_mean_forecast(spark, root))
    b = blend.as_log_prediction(store_median_forecast(spark, root))
    return blend.average_log_predictions(a, b)


def forecast_file_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the weekday-mean forecast as headered text and read it back."""
    path = out_dir or new_run_dir(spark, "forecast")
    write_forecast(weekday_mean_forecast(spark, root), path)
    return read_forecast(spark, path)


def feature_table_export(spark: SparkSession, root: str, out_dir: str | None = None,
                         years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Write the extended train and test tables as headered text and return
    the rows read back by header name."""
    from covercast.sources.text import feature_table_schema, read_feature_tables

    folder = out_dir or new_run_dir(spark, "feature_tables")
    feats = checkpointed(extended_features(load_inputs(spark, root), years))
    write_feature_tables(feats, folder)
    return read_feature_tables(spark, folder, feature_table_schema(feats.columns))


# ---------------------------------------------------------------- model jobs

@dataclass
class Prepared:
    """A stored feature table with ``label`` on train rows and a unique ``qrow``."""

    table: DataFrame
    features: list[str]

    @property
    def train(self) -> DataFrame:
        return self.table.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.table.where(F.col("split") == "test")


def prepare(spark: SparkSession, root: str, kind: str, years: Iterable[int] = DEFAULT_YEARS) -> Prepared:
    return prepared(load_inputs(spark, root), kind, years)


def prepared(inp: Inputs, kind: str, years: Iterable[int] = DEFAULT_YEARS) -> Prepared:
    """The ``base`` or ``extended`` features of ``inp``, ready for fitting and scoring."""
    if kind == "base":
        table, names = base_features(inp), base_feature_names()
    else:
        years = tuple(years)
        table, names = extended_features(inp, years), extended_feature_names(years)
    labelled = table.withColumn(
        "label", F.when(F.col("split") == "train", log_target("visitors"))
    ).withColumn("qrow", F.monotonically_increasing_id())
    return Prepared(stored(labelled, f"{kind}-features"), names)


def _tree_scores(prep: Prepared, fit) -> tuple[DataFrame, DataFrame]:
    """(train rows with label and prediction, test rows with prediction)."""
    model = fit(prep.train, prep.features)
    on_train = models.predict(model, prep.train, prep.features, keep=("qrow", "id", "label"))
    on_test = models.predict(model, prep.test, prep.features, keep=("qrow", "id"))
    return on_train, on_test


def _forest(prep: Prepared):
    return _tree_scores(prep, models.fit_forest)


def _gbt(prep: Prepared):
    return _tree_scores(prep, models.fit_gbt)


def _knn_on(prep: Prepared, queries: DataFrame, factor: float = 1.0) -> DataFrame:
    return knn.knn_search(prep.train, queries.select("qrow", *prep.features), prep.features, factor=factor)


def _knn_scores(prep: Prepared, on_train: bool = True, factor: float = 1.0):
    """k-NN log predictions for test rows and, if asked, train rows.

    Train and test rows are searched together, so the block index is built
    once; the predictions are checkpointed because both splits read them."""
    if not on_train:
        test_pred = knn.knn_predictions(_knn_on(prep, prep.test, factor))
        return None, test_pred.join(prep.test.select("qrow", "id"), "qrow")
    preds = checkpointed(knn.knn_predictions(_knn_on(prep, prep.table, factor)))
    test_pred = preds.join(prep.test.select("qrow", "id"), "qrow")
    train_pred = preds.join(prep.train.select("qrow", "id", "label"), "qrow")
    return train_pred, test_pred


def _write_outputs(spark: SparkSession, name: str, forecast: DataFrame, errors: DataFrame | None,
                   out_dir: str | None) -> DataFrame:
    out = out_dir or new_run_dir(spark, name)
    write_forecast(forecast, f"{out}/forecast")
    if errors is not None:
        write_text(errors, f"{out}/training_error")
    return read_forecast(spark, f"{out}/forecast")


def forest_forecast(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """200-tree forest on the base features; writes the forecast and its
    training error, returns the forecast read back."""
    prep = prepare(spark, root, "base")
    on_train, on_test = _forest(prep)
    err = models.training_error(on_train, "forest")
    return _write_outputs(spark, "forest_forecast", models.to_forecast(on_test), err, out_dir)


def forest_training_error(spark: SparkSession, root: str) -> DataFrame:
    on_train, _ = _forest(prepare(spark, root, "base"))
    return models.training_error(on_train, "forest")


def gbt_forecast(spark: SparkSession, root: str) -> DataFrame:
    _, on_test = _gbt(prepare(spark, root, "extended"))
    return models.to_forecast(on_test)


def gbt_training_error(spark: SparkSession, root: str) -> DataFrame:
    on_train, _ = _gbt(prepare(spark, root, "extended"))
    return models.training_error(on_train, "gbt")


def base_gbt_training_error(spark: SparkSession, root: str) -> DataFrame:
    on_train, _ = _gbt(prepare(spark, root, "base"))
    return models.training_error(on_train, "gbt_base")


def knn_neighbor_ids(spark: SparkSession, root: str) -> DataFrame:
    """The four nearest training rows of every test row (extended features)."""
    prep = prepare(spark, root, "extended")
    nb = _knn_on(prep, prep.test)
    return nb.join(prep.test.select("qrow", "id"), "qrow").select(
        "id", "neighbor_rank", "neighbor_id", "distance", "label"
    )


def knn_forecast(spark: SparkSession, root: str) -> DataFrame:
    prep = prepare(spark, root, "extended")
    _, test_pred = _knn_scores(prep, on_train=False)
    return models.to_forecast(test_pred)


def knn_forecast_base(spark: SparkSession, root: str) -> DataFrame:
    """As ``knn_forecast``, on the base features."""
    _, test_pred = _knn_scores(prepare(spark, root, "base"), on_train=False)
    return models.to_forecast(test_pred)


def knn_forecast_approx(spark: SparkSession, root: str, factor: float = 1.1) -> DataFrame:
    """As ``knn_forecast`` with blocks pruned against ``ub / factor``: every
    chosen neighbour lies within ``factor`` times the exact 4th distance."""
    prep = prepare(spark, root, "extended")
    _, test_pred = _knn_scores(prep, on_train=False, factor=factor)
    return test_pred.select("id", restore_target("prediction").alias("visitors"), "kth_distance")


def knn_training_predictions(spark: SparkSession, root: str) -> DataFrame:
    prep = prepare(spark, root, "extended")
    nb = _knn_on(prep, prep.train)
    return knn.knn_predictions(nb).join(prep.train.select("qrow", "id", "label"), "qrow").select(
        "id", "label", "prediction"
    )


def knn_training_error(spark: SparkSession, root: str) -> DataFrame:
    return models.training_error(knn_training_predictions(spark, root), "knn")


def base_knn_training_error(spark: SparkSession, root: str) -> DataFrame:
    prep = prepare(spark, root, "base")
    nb = _knn_on(prep, prep.train)
    scored = knn.knn_predictions(nb).join(prep.train.select("qrow", "label"), "qrow")
    return models.training_error(scored, "knn_base")


def _average(preds: list[DataFrame], keep: tuple[str, ...]) -> DataFrame:
    """Mean of several ``(qrow, prediction)`` tables per qrow."""
    joined = preds[0].select(*keep, F.col("prediction").alias("p0"))
    for i, p in enumerate(preds[1:], start=1):
        joined = joined.join(p.select("qrow", F.col("prediction").alias(f"p{i}")), "qrow")
    total = sum(F.col(f"p{i}") for i in range(len(preds)))
    return joined.select(*keep, (total / len(preds)).alias("prediction"))


def ensemble_forecast(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Boosted trees and 4-NN on the extended features, averaged in log space.
    Writes the feature tables, both models' training errors and the forecast."""
    out = out_dir or new_run_dir(spark, "ensemble_forecast")
    prep = prepare(spark, root, "extended")
    write_feature_tables(prep.table.drop("label", "qrow"), f"{out}/features")
    (gbt_train, gbt_test), (knn_train, knn_test) = side_by_side(lambda: _gbt(prep), lambda: _knn_scores(prep))
    errors = models.training_error(gbt_train, "gbt").unionByName(models.training_error(knn_train, "knn"))
    avg = _average([gbt_test, knn_test], ("qrow", "id"))
    return _write_outputs(spark, "ensemble_forecast", models.to_forecast(avg), errors, out)


def ensemble_training_error(spark: SparkSession, root: str) -> DataFrame:
    prep = prepare(spark, root, "extended")
    (gbt_train, _), (knn_train, _) = side_by_side(lambda: _gbt(prep), lambda: _knn_scores(prep))
    knn_train = knn_train.select("qrow", "prediction")
    avg = _average([gbt_train, knn_train], ("qrow", "label"))
    return models.training_error(avg, "ensemble")


def three_model_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees, 4-NN and the forest on the base features, averaged in log space."""
    prep = prepare(spark, root, "base")
    (_, gbt_test), (_, forest_test), (_, knn_test) = side_by_side(
        lambda: _gbt(prep), lambda: _forest(prep), lambda: _knn_scores(prep, on_train=False)
    )
    return models.to_forecast(_average([gbt_test, knn_test, forest_test], ("qrow", "id")))
