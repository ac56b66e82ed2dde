"""How far the rows to forecast lie outside of what the models learnt from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feature_drift(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per feature: missing share, range and mean among ``train`` and
    ``test`` rows, and the share of known test values outside the train range.

    NULL and NaN are missing. Features must not be filled yet, or a fill value
    would count as a real one."""
    values = table.select("split", *[F.col(f).cast("double").alias(f) for f in features]).unpivot(
        "split", list(features), "feature", "value"
    ).withColumn("value", F.when(~F.isnan("value"), F.col("value")))

    def summary(split: str) -> list:
        return [
            F.avg(F.col("value").isNull().cast("double")).alias(f"{split}_missing_share"),
            F.min("value").alias(f"{split}_min"),
            F.avg("value").alias(f"{split}_mean"),
            F.max("value").alias(f"{split}_max"),
        ]

    names = table.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, features))).alias("feature"))
    train = names.join(values.where("split = 'train'").groupBy("feature").agg(*summary("train")), "feature", "left")
    outside = (F.col("value") < F.col("train_min")) | (F.col("value") > F.col("train_max"))
    test = values.where("split = 'test'").join(F.broadcast(train), "feature").groupBy("feature").agg(
        *summary("test"), F.avg(outside.cast("double")).alias("outside_share")
    )
    return train.join(test, "feature", "left")
