"""Fit a model on the `train` split, save it, and score all rows with the reloaded model."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillbook.functions.columns import named
from tillbook.tasks import get_fixed_partition_count
from tillbook.workspace import materialize

IS_TRAIN = "split = 'train'"

# Feature hashing keeps the model size fixed regardless of the number of listings and SKUs.
_NUM_HASHED_FEATURES = 1 << 15


def fit_predict_logistic(
    df: DataFrame,
    keep_cols: Sequence[str],
    label: str,
    features: Mapping[str, str],
    l2_penalty: float,
    model_folder: str,
) -> DataFrame:
    """Fit a logistic regression and return `keep_cols` plus the probability of `label` as `prediction`.

    `features` maps names to SQL expressions; strings and booleans are treated as categorical. `l2_penalty` shrinks
    the coefficients of rare categories toward zero, by an amount that is independent of the row count.
    """
    features_df, train_df, label_stats = _prepare_training_data(
        df, keep_cols, label, features, weight="1"
    )
    if not label_stats.varies:
        return features_df.select(
            *keep_cols, F.lit(label_stats.least).alias("prediction")
        )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=l2_penalty / label_stats.weight,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    scored_df = _save_and_reload(
        estimator.fit(hasher.transform(train_df)), model_folder
    ).transform(hasher.transform(features_df))
    return scored_df.select(
        *keep_cols, vector_to_array(scored_df.probability)[1].alias("prediction")
    )


def fit_predict_linear(
    df: DataFrame,
    keep_cols: Sequence[str],
    label: str,
    features: Mapping[str, str],
    model_folder: str,
    weight: str = "1",
) -> DataFrame:
    """Fit a least-squares regression and return `keep_cols` plus the predicted `label` as `prediction`.

    `features` maps names to numeric SQL expressions. The `weight` expression must depend only on those features.
    """
    features_df, train_df, label_stats = _prepare_training_data(
        df, keep_cols, label, features, weight
    )
    if not label_stats.varies:
        return features_df.select(
            *keep_cols, F.lit(label_stats.least).alias("prediction")
        )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    # A small L2 penalty keeps the normal equations solvable when features are collinear.
    estimator = LinearRegression(weightCol="weight", solver="normal", regParam=1e-6)
    model = _save_and_reload(estimator.fit(assembler.transform(train_df)), model_folder)
    return model.transform(assembler.transform(features_df)).select(
        *keep_cols, "prediction"
    )


def _prepare_training_data(
    df: DataFrame,
    keep_cols: Sequence[str],
    label: str,
    features: Mapping[str, str],
    weight: str,
) -> tuple[DataFrame, DataFrame, Row]:
    """Return all rows with their features, the training set, and its summary statistics.

    The statistics are the total weight, the minimum label and whether the label varies.

    Duplicate training rows are collapsed into one row with their combined weight, which makes each iteration
    cheaper. Rows are partitioned and sorted by label and feature values only, so non-training rows cannot affect
    even the floating-point summation order.
    """
    features_df = materialize(
        df.select(
            *keep_cols,
            *named(label=f"double({label})", weight=f"double({weight})", **features),
        )
    )
    key_cols = ["label", *features]
    deduplicated_df = (
        features_df.filter(IS_TRAIN)
        .groupBy(*key_cols)
        .agg(*named(weight="count(*) * max(weight)"))
    )
    train_df = materialize(
        deduplicated_df.repartition(
            get_fixed_partition_count(df.sparkSession), *key_cols
        ).sortWithinPartitions(*key_cols)
    )
    stats_df = train_df.agg(
        *named(
            weight="sum(weight)",
            least="nvl(min(label), 0D)",
            varies="min(label) < max(label)",
        )
    )
    return features_df, train_df, stats_df.first()


def _save_and_reload(model: Model, folder: str) -> Model:
    path = f"{folder}/model-{uuid.uuid4().hex}"
    model.save(path)
    return type(model).load(path)
