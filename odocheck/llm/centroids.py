"""Clusters of vectors around centroids, computed by Spark's own expressions.

Vectors and centroids are whole numbers, so every distance, every mean and every
tie is exact and reruns agree.  The centroids are a literal array of arrays:
``zip_with`` and ``aggregate`` give a vector's squared distance to each, and the
least struct of distance and number names its cluster.  The new centroids come
from sums of columns, which Spark aggregates before it shuffles a row for each
cluster and task.  No Python runs on vectors, and only centroids reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odocheck.llm.tables import read_table, saved

#: Components are below this in magnitude, so that distances fit in 64 bits.
LARGEST = 65_536


def _whole(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id``, the components as whole numbers and their ``square``, of complete vectors of the size only."""
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < LARGEST))
    return (vectors.where((F.size("embedding") == size) & fits)
            .select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))
            .withColumn("square", _dot("v", "v")))


def _dot(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)


def nearest(centroids: list[list[int]]) -> Column:
    """The least squared ``distance`` from the column ``v`` to a centroid, and the number of the first that has it.

    It is |v|^2 + |c|^2 - 2 vc, which leaves one product for each component; ``square`` holds |v|^2.
    """
    literal = F.expr("array(" + ",".join(
        f"struct(array({','.join(f'{x}L' for x in c)}) AS c, {sum(x * x for x in c)}L AS square)" for c in centroids) + ")")
    return F.array_min(F.transform(literal, lambda one, i: F.struct(
        (F.col("square") + one["square"] - 2 * _dot("v", one["c"])).alias("distance"), i.alias("cluster"))))


def clustered(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256) -> DataFrame:
    """Assign vectors to the nearest of some centroids after some rounds of moving these to their vectors' means.

    ``vectors`` needs ``vec_id`` (an integer) and ``embedding`` (an array of numbers);
    other columns are ignored.  A component x counts as floor(``scale`` x).  The
    centroids start as vectors picked by a checksum of their ids, and their means
    are rounded down.  A centroid without vectors stays where it is.

    Returns one row per row with ``size`` complete, finite components below
    ``LARGEST`` in magnitude: ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over
    all), and ``centroid`` (its components).  Other rows are left out.  Fewer
    vectors than ``clusters`` make as many clusters; none give no rows.
    """
    whole = saved(_whole(vectors, size, scale), "whole-vectors")
    picked = F.sha2(F.concat(F.lit("2:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = [list(r.v) for r in whole.orderBy(picked, "v").limit(clusters).collect()]
    if not centroids:
        kinds = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
        return vectors.sparkSession.createDataFrame([], kinds)
    for _ in range(rounds):
        sums = (whole.select("v", nearest(centroids)["cluster"].alias("cluster")).groupBy("cluster")
                .agg(F.count("*").alias("n"), *[F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(size)]).collect())
        for row in sums:
            centroids[row["cluster"]] = [total // row["n"] for total in row[2:]]
    found = saved(whole.select("vec_id", nearest(centroids).alias("near")).select("vec_id", "near.cluster", "near.distance"), "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    ends = vectors.sparkSession.createDataFrame(
        [(k, inertia.get(k, 0), sum(inertia.values()), c) for k, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (found.join(F.broadcast(ends), "cluster")  # a row for each of the centroids, whatever the data
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in 40 clusters, each with a checksum of its centroid."""
    found = clustered(read_table(spark, tables_dir, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
