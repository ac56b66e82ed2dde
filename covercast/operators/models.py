"""Tree regressors on the log target, their scoring, and training error.

Both learners are MLlib's distributed trees: the training table is cached
and each tree level is one pass over it. The label is ln(1 + visitors).
"""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler, VectorSlicer
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covercast.functions.columns import log_target, restore_target
from covercast.session import ensure_checkpoint_dir, side_by_side


#: Tables up to this size are fitted in one partition.
ROWS_OF_ONE_PARTITION = 4_500
#: Trees of a forest that see the same features.
TREES_PER_CHOICE = 10
FORESTS_AT_ONCE = 4
#: Fits to more rows than this take turns. Each of their passes keeps a cluster busy, and each fit holds
#: its own binned copy of the rows, which together would push one another from memory to disk.
ROWS_SIDE_BY_SIDE = 500_000
_TURN = threading.Lock()


@dataclass(frozen=True)
class ForestParams:
    """A regression forest of ``num_trees`` trees, each grown on about 90% of
    rows drawn without replacement and on about 90% of the features."""

    num_trees: int = 200
    row_fraction: float = 0.9
    feature_fraction: float = 0.9
    max_depth: int = 5
    min_rows_per_leaf: int = 20
    max_bins: int = 64
    max_memory_mb: int = 64
    seed: int = 17


@dataclass(frozen=True)
class BoostingParams:
    """Boosted regression trees with squared loss.

    ``learning_rate`` is the shrinkage applied to a tree fitted to the
    residual. MLlib fits each tree to the loss gradient, twice the residual
    for squared loss, so its step size is half the learning rate."""

    stages: int = 100
    max_depth: int = 3
    learning_rate: float = 0.2
    max_bins: int = 32
    seed: int = 17


def labelled(rows: DataFrame) -> DataFrame:
    """Rows with ``label`` = ln(1 + visitors)."""
    return rows.withColumn("label", log_target("visitors"))


def assemble(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error").transform(rows)


def fit_forest(train: DataFrame, features: Sequence[str], params: ForestParams = ForestParams()) -> PipelineModel:
    """Fit a forest whose trees each see their own share of the features.

    MLlib draws features anew for every node. So the forest is made of small ones, each grown on columns
    drawn for it, and the prediction is the mean over all trees."""
    rng = np.random.default_rng(params.seed)
    n_seen = max(1, round(params.feature_fraction * len(features)))
    sizes = [len(x) for x in np.array_split(np.arange(params.num_trees), -(-params.num_trees // TREES_PER_CHOICE))]
    choices = [sorted(rng.choice(len(features), n_seen, replace=False).tolist()) for _ in sizes]

    def grown(i: int, data: DataFrame) -> list:
        columns = VectorSlicer(inputCol="features", outputCol=f"features_{i}", indices=choices[i])
        learner = RandomForestRegressor(
            featuresCol=f"features_{i}",
            labelCol="label",
            predictionCol=f"prediction_{i}",
            numTrees=sizes[i],
            subsamplingRate=params.row_fraction,
            bootstrap=False,
            featureSubsetStrategy="all",
            maxDepth=params.max_depth,
            minInstancesPerNode=params.min_rows_per_leaf,
            maxBins=params.max_bins,
            maxMemoryInMB=params.max_memory_mb,
            seed=params.seed + i,
        )
        return [columns, learner.fit(columns.transform(data))]

    with _placed(train, features) as (data, alone):
        at_once = 1 if alone else FORESTS_AT_ONCE
        grown_ = side_by_side(*[partial(grown, i, data) for i in range(len(sizes))], at_once=at_once)
    total = " + ".join(f"{n} * prediction_{i}" for i, n in enumerate(sizes))
    mean = SQLTransformer(statement=f"SELECT *, ({total}) / {params.num_trees} AS prediction FROM __THIS__")
    return PipelineModel([*chain.from_iterable(grown_), mean])


def fit_gbt(train: DataFrame, features: Sequence[str], params: BoostingParams = BoostingParams()):
    ensure_checkpoint_dir(train.sparkSession)
    learner = GBTRegressor(
        featuresCol="features",
        labelCol="label",
        lossType="squared",
        maxIter=params.stages,
        maxDepth=params.max_depth,
        stepSize=params.learning_rate / 2,
        maxBins=params.max_bins,
        # Node-id caching pays off for deep trees only; the running
        # predictions are still checkpointed every 10 stages.
        cacheNodeIds=False,
        checkpointInterval=10,
        seed=params.seed,
    )
    with _placed(train, features) as (data, _):
        return learner.fit(data)


@contextmanager
def _placed(train: DataFrame, features: Sequence[str]) -> Iterator[tuple[DataFrame, bool]]:
    """A persisted copy of the assembled rows, and whether they are so many that they are fitted alone.

    MLlib samples rows by partition. Partitions follow from the rows alone
    (their number and their values), so a fit doesn't depend on the cluster. Both their number
    and their size grow with the rows, since every pass over the rows takes a task for each partition."""
    rows = train.select("label", *features)
    n_rows = rows.count()
    alone = n_rows > ROWS_SIDE_BY_SIDE
    parts = max(1, math.ceil((n_rows / ROWS_OF_ONE_PARTITION) ** 0.6))
    placed = rows.withColumn("_place", F.xxhash64("label", *features))
    placed = placed.repartition(parts, "_place").sortWithinPartitions("_place")
    with _TURN if alone else nullcontext():
        data = assemble(placed, features).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield data, alone
        finally:
            data.unpersist()


def predict(model, rows: DataFrame, features: Sequence[str], keep: Sequence[str] = ("id",)) -> DataFrame:
    """``keep`` columns with the unclipped log-scale ``prediction``."""
    return model.transform(assemble(rows, features)).select(*keep, "prediction")


def to_forecast(predictions: DataFrame) -> DataFrame:
    """Log-scale predictions to visitors, clipped below at 0."""
    return predictions.select("id", restore_target("prediction").alias("visitors"))


def training_error(scored: DataFrame, model_name: str, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: model, number of rows, root mean squared log error."""
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("rmsle"),
    ).select(F.lit(model_name).alias("model"), "n_rows", "rmsle")


def constant_mean_error(train: DataFrame, label: str = "label") -> DataFrame:
    """Error of predicting the mean label everywhere (population std. dev.)."""
    return train.agg(F.stddev_pop(label).alias("rmsle"))
