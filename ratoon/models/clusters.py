"""Cluster cells into management groups by their distribution of planned work order types."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    sqrt,
    zip_with,
)

from ratoon.farm import areas, dimensions
from ratoon.parallel import run_in_parallel
from ratoon.sources.lookups import filter_by_kind
from ratoon.sources.tables import Tables
from ratoon.workspace import materialize, materialize_with_metrics


def cell_profiles(tables: Tables) -> DataFrame:
    """Return each cell's ``work_orders`` count and a ``profile`` with the share of each order type in the lookup table."""
    type_ids = sorted(
        row.id
        for row in filter_by_kind(tables["lookups"], "work_order_type")
        .select("id")
        .collect()
    )
    order_type = col("type_work_order_id")
    shares = array(
        *(count_if(order_type == type_id) / count("*") for type_id in type_ids)
    ).cast("array<double>")
    return (
        areas.get_planned_cells(tables)
        .join(
            dimensions.orders(tables).where(order_type.isin(type_ids)), "work_order_id"
        )
        .groupBy("cell_id")
        .agg(count("*").alias("work_orders"), shares.alias("profile"))
    )


def cell_work_clusters(
    tables: Tables, num_clusters: int = 4, num_runs: int = 4
) -> DataFrame:
    """Return each cell's ``cluster`` and ``distance`` to its centroid, using the best of ``num_runs`` k-means fits."""
    cells_df, metrics = materialize_with_metrics(
        cell_profiles(tables), "cell_profiles", cells=count("*")
    )
    if not metrics["cells"]:
        return cells_df.select(
            "cell_id",
            "work_orders",
            lit(0).alias("cluster"),
            lit(0.0).alias("distance"),
        )
    features = array_to_vector(col("profile"))
    # Many cells share a profile, so fit on the distinct profiles, weighted by cell count.
    profiles_df = materialize(
        cells_df.groupBy("profile").count(), "distinct_profiles"
    ).withColumn("features", features)
    models = run_in_parallel(
        cells_df.sparkSession,
        lambda seed: KMeans(k=num_clusters, seed=seed, weightCol="count").fit(
            profiles_df
        ),
        range(num_runs),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    clustered_df = best_model.transform(
        cells_df.withColumn("features", features)
    ).withColumnRenamed("prediction", "cluster")
    centroid = array(
        *(avg(col("profile")[i]) for i in range(len(best_model.clusterCenters()[0])))
    )
    # Safe to broadcast: there is only one centroid per cluster.
    centroids_df = broadcast(
        clustered_df.groupBy("cluster").agg(centroid.alias("mean"))
    )
    squared_diffs = zip_with("profile", "mean", lambda value, mean: (value - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered_df.join(centroids_df, "cluster").select(
        "cell_id", "work_orders", "cluster", distance.alias("distance")
    )
