"""Customer clustering on RFM metrics, as an alternative to rule-based segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from tillroll.functions.money import total_as_double
from tillroll.learning.training import UNLIMITED, fit_and_save
from tillroll.operators.marts import customer_totals, order_totals
from tillroll.operators.retention import known_purchases
from tillroll.operators.rfm import METRICS
from tillroll.sources.scratch import materialize


def purchase_metrics(lines: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value from purchases only, so none is negative."""
    totals = materialize(customer_totals(order_totals(known_purchases(lines))))
    as_of_date = totals.agg(F.max("last_purchase_date")).scalar()
    return totals.select(
        "customer_id",
        datediff(as_of_date, "last_purchase_date").alias("recency"),
        col("total_orders").alias("frequency"),
        total_as_double("total_spent").alias("monetary"),
    )


def cluster_customers(
    lines: DataFrame, folder: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardised RFM metrics.

    The model saved under ``folder`` includes the scaler and centroids, so it can score any
    ``purchase_metrics`` output.
    """
    metrics = materialize(purchase_metrics(lines))
    if metrics.isEmpty():
        return metrics.withColumn("cluster", lit(0))
    log_exprs = ", ".join(f"log1p({name}) AS log_{name}" for name in METRICS)
    stages = [
        SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"log_{name}" for name in METRICS], outputCol="logarithms"
        ),
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True),
        KMeans(k=num_clusters, seed=0, maxIter=UNLIMITED, predictionCol="cluster"),
    ]
    model = fit_and_save(stages, metrics, folder)
    return model.transform(metrics).select(*metrics.columns, "cluster")
