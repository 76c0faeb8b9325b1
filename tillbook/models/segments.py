"""SKU segmentation by clustering on sales metrics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import derive_columns, named
from tillbook.functions.measures import IS_COMPLETED_REAL_ORDER
from tillbook.functions.money import safe_divide
from tillbook.workspace import materialize

_FEATURES = {
    "volume": "ln(count(*))",
    "margin": safe_divide("sum(profit)", "sum(sub_paid)"),
    "refund_share": safe_divide("sum(refund_fee)", "sum(sub_paid)"),
}


def sku_segments(
    detail: DataFrame, num_segments: int = 5, min_rows: int = 3, seed: int = 7
) -> DataFrame:
    """Cluster SKUs with enough completed real sales using k-means on standardized volume, margin and refund share.

    Segments are numbered by ascending margin, so 0 holds the SKUs to reprice or drop, and the last those to promote.
    """
    skus = materialize(
        detail.filter(IS_COMPLETED_REAL_ORDER)
        .groupBy("link_id", "sku_name")
        .agg(
            *named(
                **_FEATURES, eligible=f"count(*) >= {min_rows} AND sum(sub_paid) > 0"
            )
        )
        .filter("eligible")
        .drop("eligible")
        .sortWithinPartitions("link_id", "sku_name")
    )
    stats_exprs = {
        feature: f"struct(avg({feature}) AS mean, stddev_pop({feature}) AS spread, min({feature}) < max({feature}) AS varies)"
        for feature in _FEATURES
    }
    feature_stats = skus.agg(*named(**stats_exprs)).first().asDict()
    scaled_features = [
        (F.col(feature) - stats.mean) / stats.spread
        for feature, stats in feature_stats.items()
        if stats.varies
    ]
    if not scaled_features:
        return derive_columns(skus, segment="0")
    dataset = skus.withColumn("features", array_to_vector(F.array(*scaled_features)))
    clustered = (
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005)
        .fit(dataset)
        .transform(dataset)
    )
    ranked_clusters = (
        clustered.groupBy("prediction")
        .avg("margin")
        .orderBy("avg(margin)", "prediction")
        .limit(num_segments)
    )
    segment_mapping = ", ".join(
        f"{row.prediction}, {segment}"
        for segment, row in enumerate(ranked_clusters.collect())
    )
    return clustered.select(
        *skus.columns, *named(segment=f"map({segment_mapping})[prediction]")
    )
