"""K-means clustering of local markets by price level and days on market."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.frames import aggregate, filter_not_null, with_columns
from hearthline.functions.literals import literal
from hearthline.operators.quantiles import median
from hearthline.operators.summaries import summarize
from hearthline.scratch import materialize

MIN_SALES = 2

_CLUSTER_FEATURES = {
    "median_close_price": median("close_price"),
    "median_price_per_sqft": median("close_price / living_area"),
    "median_dom": median("days_on_market"),
}


def cluster_markets(
    sales: DataFrame,
    area_col: str = "postal_code",
    num_clusters: int = 6,
    seed: int = 7,
) -> DataFrame:
    """Return each area's medians and a ``cluster_id`` from k-means on the standardised log medians."""
    summary_df = summarize(
        filter_not_null(sales, area_col, "living_area"),
        [area_col],
        {"sales_count": "count(*)", **_CLUSTER_FEATURES},
    )
    areas_df = materialize(summary_df.filter(f"sales_count >= {MIN_SALES}"))
    stats_exprs = {
        name: f"array(avg(log1p({name})), stddev_pop(log1p({name})))"
        for name in _CLUSTER_FEATURES
    }
    scaled_features = [
        f"(log1p({name}) - {literal(mean)}) / {literal(stddev)}"
        for name, (mean, stddev) in aggregate(areas_df, [], **stats_exprs)
        .first()
        .asDict()
        .items()
        if stddev
    ]
    if not scaled_features:
        return with_columns(areas_df, cluster_id="0")
    features_df = areas_df.withColumn(
        "point", array_to_vector(expr(f"array({', '.join(scaled_features)})"))
    )
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=30,
        tol=0.01,
        featuresCol="point",
        predictionCol="cluster_id",
    )
    return k_means.fit(features_df).transform(features_df).drop("point")
