"""A gradient-boosted tree model that predicts CO2 per km from age, type, size and year.

Trees only use binned features, so records in the same bins are pre-aggregated into one weighted example.
With squared-error loss this leaves the splits unchanged, and the boosting iterations run over a table
whose size is independent of the fleet size.
"""

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, least, lit

from peerlens.operators.metrics import METRIC, filter_complete
from peerlens.operators.slices import add_interval_index
from peerlens.storage.files import SharedPath, write_json_atomically, escape_glob
from peerlens.storage.scratch import materialize

NUM_TREES = 8
MAX_DEPTH = 5
LEARNING_RATE = 0.5
MAX_BINS = 64
SEED = 42

# Minimum leaf size: this many records or this fraction of all records, whichever is smaller.
MIN_LEAF_RECORDS = 100
MIN_LEAF_FRACTION = 0.02

# Winsorize both tails of the target for training, so that misplaced decimal points do not distort the trees.
WINSORIZE_FRACTION = 0.002

_QUANTILE_RELATIVE_ERROR = 0.0005
_EXAMPLES_PER_TASK = 25_000

# Type is target-encoded as its mean, which orders the types as a categorical split would and handles unseen types.
_FEATURES = ["baseline", "size", "age", "year"]


@dataclass(frozen=True)
class BoostedModel:
    """A trained gradient-boosted tree model with per-type baselines.

    Attributes:
        trees: The ensemble that predicts the residual from the baseline, in multiples of ``unit``.
        baselines: The mean target (``baseline``) of each ``type`` in the training data.
        overall_mean: The fallback baseline for types not seen in training.
    """

    trees: GBTRegressionModel
    baselines: DataFrame
    overall_mean: float
    unit: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``baseline`` and ``prediction`` to records that have type, size and age."""
        with_baseline = df.join(self.baselines, "type", "left").fillna(
            {"baseline": self.overall_mean}
        )
        predictions = self.trees.transform(_assemble_features(with_baseline))
        prediction = col("baseline") + self.unit * col("prediction")
        return predictions.select(
            *df.columns, "baseline", prediction.alias("prediction")
        )

    def save(self, path: str) -> None:
        self.trees.save(f"{path}/trees")
        self.baselines.write.parquet(f"{path}/baselines")
        scale = {"overall_mean": self.overall_mean, "unit": self.unit}
        write_json_atomically(self.baselines.sparkSession, f"{path}/scale.json", scale)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedModel":
        baselines = spark.read.parquet(escape_glob(f"{path}/baselines"))
        scale = SharedPath(spark, f"{path}/scale.json").read_json()
        return cls(GBTRegressionModel.load(f"{path}/trees"), baselines, **scale)


def hold_out_last_year(normalized: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split complete records into a training set (all earlier years) and a holdout set (the last year)."""
    records = filter_complete(normalized)
    last_year = lit(records.agg(F.max("year")).first()[0])
    return records.filter(col("year") < last_year), records.filter(
        col("year") == last_year
    )


def fit_boosted(
    train_df: DataFrame,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    winsorize_fraction: float = WINSORIZE_FRACTION,
) -> BoostedModel | None:
    """Train on records that have a metric, type, size and age. Return ``None`` if there are no records.

    Args:
        winsorize_fraction: The fraction of target values to clip in each tail for training. Zero disables clipping.
    """
    probabilities = [
        winsorize_fraction,
        *[i / MAX_BINS for i in range(1, MAX_BINS)],
        1 - winsorize_fraction,
    ]
    size_quantiles, metric_quantiles = train_df.approxQuantile(
        ["size", METRIC], probabilities, _QUANTILE_RELATIVE_ERROR
    )
    if not metric_quantiles:
        return None
    low = metric_quantiles[0]
    high = metric_quantiles[-1]
    examples = materialize(
        add_interval_index(train_df, "size", sorted(set(size_quantiles)), "size_bin")
        .groupBy("type", "year", "age", "size_bin")
        .agg(
            count("*").alias("records"),
            avg("size").alias("size"),
            F.sum(METRIC).alias("total"),
            avg(least(greatest(METRIC, lit(low)), lit(high))).alias("clipped_mean"),
        ),
        "training-examples",
    )
    mean = expr("sum(total) / sum(records) AS baseline")
    baselines = materialize(examples.groupBy("type").agg(mean), "type-baselines")
    overall_mean, num_records, num_examples = examples.agg(
        mean, F.sum("records"), count("*")
    ).first()

    unit = (high - low) or 1.0
    labelled = examples.join(baselines, "type").withColumn(
        "label", expr("clipped_mean - baseline") / unit
    )
    regressor = GBTRegressor(
        weightCol="records",
        maxIter=num_trees,
        maxDepth=max_depth,
        maxBins=MAX_BINS,
        # Spark's gradient of the squared error is twice the residual.
        stepSize=LEARNING_RATE / 2,
        minWeightFractionPerNode=min(MIN_LEAF_RECORDS / num_records, MIN_LEAF_FRACTION),
        seed=SEED,
    )
    assembled = _assemble_features(
        labelled.repartition(math.ceil(num_examples / _EXAMPLES_PER_TASK), *_FEATURES)
    )
    assembled = assembled.select("features", "label", "records").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        return BoostedModel(regressor.fit(assembled), baselines, overall_mean, unit)
    finally:
        assembled.unpersist()


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of ``records`` and the mean absolute error of the model and the baseline."""
    return predictions.selectExpr(
        "count(*) AS records",
        f"avg(abs(prediction - {METRIC})) AS model_mae",
        f"avg(abs(baseline - {METRIC})) AS baseline_mae",
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(df)
