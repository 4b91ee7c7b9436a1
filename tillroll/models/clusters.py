"""Customer segmentation with k-means, as an alternative to the static RFM code lookup table."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, greatest, lit, log1p


def fit(metrics_df: DataFrame, n_clusters: int = 5) -> PipelineModel | None:
    """Fit a scaler and k-means pipeline on non-null RFM metrics. Return None for empty input.

    Features are log-transformed and standardised so that a few very large accounts do not dominate
    the clusters and no feature outweighs another because of its scale.
    """
    if metrics_df.isEmpty():
        return None
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    # The default block solver fails if there are fewer distinct points than clusters.
    k_means = KMeans(k=n_clusters, maxIter=100, tol=0.005, seed=0, solver="row")
    return Pipeline(stages=[scaler, k_means]).fit(_with_feature_vector(metrics_df))


def assign_clusters(metrics_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the 1-based ``cluster_id`` of each customer's nearest centroid."""
    if model is None:
        return metrics_df.withColumn("cluster_id", lit(None).cast("int"))
    cluster_id = (col("prediction") + 1).alias("cluster_id")
    return model.transform(_with_feature_vector(metrics_df)).select(
        *metrics_df.columns, cluster_id
    )


def _with_feature_vector(metrics_df: DataFrame) -> DataFrame:
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in ("r", "f", "m")
    ]
    return metrics_df.withColumn("point", array_to_vector(array(*log_features)))
