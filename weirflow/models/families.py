"""K-means clustering of messages by their populated fields."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    explode_outer,
    from_json,
    lit,
    size,
    sort_array,
    to_json,
)

from weirflow.frames import cached, collect_metadata, evaluate_once
from weirflow.functions.messages import filled_names
from weirflow.functions.values import fingerprint
from weirflow.operators.joins import salted_lookup_join
from weirflow.storage import materialize

NUM_CLUSTERS = 8
_SEEDS = (1, 2)


def cluster_messages_by_fields(
    records: DataFrame, families: int = NUM_CLUSTERS
) -> tuple[DataFrame, DataFrame]:
    """Assign each JSON object to a cluster and return the assignments and the cluster profiles.

    Messages share a small number of populated field sets, so the model is trained on the distinct
    sets, weighted by record count. A profile gives the cluster's size and each field's fill rate.
    """
    field_names_json = to_json(
        sort_array(filled_names(col("msg_value").cast("string")))
    )
    messages = materialize(
        evaluate_once(records, "shape", field_names_json)
        .filter(col("shape").isNotNull())
        .select(
            "partition_no",
            "msg_offset",
            "shape",
            fingerprint("shape").alias("shape_id"),
        ),
        "filled-names",
    )
    field_sets = (
        messages.groupBy("shape_id", "shape")
        .agg(count("*").alias("records"))
        .select(
            "shape_id", "records", from_json("shape", "array<string>").alias("names")
        )
    )
    clustered_sets = _cluster_field_sets(field_sets, families)
    cluster_lookup = clustered_sets.select(
        "shape_id", size("names").alias("filled_fields"), "cluster_no"
    )
    assignments = salted_lookup_join(
        messages.drop("shape"), cluster_lookup, ["shape_id"]
    ).drop("shape_id")
    return assignments, _profile_clusters(clustered_sets)


def _cluster_field_sets(field_sets: DataFrame, families: int) -> DataFrame:
    field_sets = materialize(field_sets, "shapes")
    field_name_rows = collect_metadata(
        field_sets.select(explode("names")).distinct(), "field names"
    )
    # Use one dimension per field name. The vocabulary cannot be empty, so fall back to an all-zero one.
    vectorizer = CountVectorizerModel.from_vocabulary(
        sorted(name for (name,) in field_name_rows) or [""],
        "names",
        "features",
        binary=True,
    )
    with cached(vectorizer.transform(field_sets)) as vectors:
        if vectors.isEmpty():
            return vectors.drop("features").withColumn("cluster_no", lit(0))
        kmeans = KMeans(
            k=families, weightCol="records", predictionCol="cluster_no", maxIter=15
        )
        models = (kmeans.setSeed(seed).fit(vectors) for seed in _SEEDS)
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return materialize(
            best_model.transform(vectors).drop("features"), "shape-families"
        )


def _profile_clusters(clustered_sets: DataFrame) -> DataFrame:
    cluster_sizes = clustered_sets.groupBy("cluster_no").agg(
        F.sum("records").alias("cluster_size")
    )
    return (
        clustered_sets.select(
            "cluster_no", "records", explode_outer("names").alias("field_name")
        )
        .groupBy("cluster_no", "field_name")
        .agg(F.sum("records").alias("filled"))
        .join(broadcast(cluster_sizes), "cluster_no")
        .withColumn("filled_share", col("filled") / col("cluster_size"))
        .select("cluster_no", "cluster_size", "field_name", "filled_share")
    )
