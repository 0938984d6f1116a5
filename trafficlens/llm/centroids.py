"""Centroid clustering of embedding vectors in whole numbers, with SQL expressions only.

Components are scaled to integers, so distances and means are exact and a run
gives the same clusters on any number of machines. The centroids are literals
of the query: ``zip_with`` and ``aggregate`` sum a vector's squared differences to each of them,
``array_min`` over (distance, number) picks the nearest, and one column sum
per component moves them. Only those sums, one row per cluster, reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.batches import stored

SCALE = 64
LARGEST = 1 << 27  # components beyond this are set to it: squared distances then fit 64 bits


def whole_vectors(vectors: DataFrame, dimensions: int, vector_col: str = "embedding") -> DataFrame:
    """The rows whose vector has ``dimensions`` finite components, with them as integers in ``point``."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def scaled(x: Column) -> Column:
        return F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x * SCALE))).cast("long")

    return vectors.where((F.size(vector) == dimensions) & finite).withColumn("point", F.transform(vector, scaled))


def first_centroids(points: DataFrame, count: int, id_col: str = "vec_id") -> list[list[int]]:
    """The points with the ``count`` smallest hashes of their ids: a draw that does not depend on the order of rows."""
    draw = F.sha2(F.concat(F.lit("1:"), F.col(id_col).cast("string")), 256)
    rows = points.where(F.col(id_col).isNotNull()).select(draw.alias("draw"), "point").orderBy("draw", "point").limit(count)
    return [row.point for row in rows.collect()]


def nearest(point: Column, centroids: list[list[int]]) -> Column:
    """Squared ``distance`` and number (``cluster``) of the centroid nearest to ``point``; ties go to the smaller number."""

    def distance(centroid: list[int]) -> Column:
        literal = F.lit(centroid).cast("array<long>")
        return F.aggregate(F.zip_with(point, literal, lambda x, c: (x - c) * (x - c)), F.lit(0).cast("long"), lambda s, x: s + x)

    return F.array_min(
        F.array(*(F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)))
    )


def moved(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Every centroid at the floored mean of its points; one without points stays."""
    parts = [F.col("point")[i] for i in range(len(centroids[0]))]
    sums = points.groupBy(nearest(F.col("point"), centroids)["cluster"].alias("cluster")).agg(
        F.count(F.lit(1)).alias("n"), F.array(*(F.sum(p) for p in parts)).alias("sums")
    )
    after = list(centroids)
    for row in sums.collect():
        after[row.cluster] = [total // row.n for total in row.sums]
    return after


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, list[list[int]]]:
    """Assign every usable vector to one of ``clusters`` centroids after ``rounds`` of moving them.

    Returns ``id_col``, ``cluster`` and squared ``distance`` (in scaled
    integers) of every row, and the centroids. Rows whose vector is null, of
    another length or not finite throughout are left out; repeated rows all count. A row without an id is
    assigned like any other but never starts a cluster. With fewer rows than ``clusters`` there are fewer centroids, with
    none the result is empty. Other columns of the table are not read.
    """
    points = stored(whole_vectors(vectors.select(id_col, vector_col), dimensions, vector_col).select(id_col, "point"), "points")
    centroids = first_centroids(points, clusters, id_col)
    if not centroids:
        return points.select(id_col, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), []
    for _ in range(rounds):
        centroids = moved(points, centroids)
    assigned = points.select(id_col, nearest(F.col("point"), centroids).alias("near"))
    return stored(assigned.select(id_col, "near.cluster", "near.distance"), "assigned"), centroids


def with_inertia(assigned: DataFrame) -> DataFrame:
    """Add ``cluster_inertia`` and ``inertia``: the distances summed over the row's cluster and over all rows.

    A sum that does not fit 64 bits is null.
    """
    sums = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("n")).collect()
    whole = [row.n for row in sums]
    total = None if None in whole or sum(whole) >= 1 << 63 else sum(whole)
    own = F.lit(None).cast("long")
    for row in sums:
        own = F.when(F.col("cluster") == row.cluster, F.lit(row.n).cast("long")).otherwise(own)
    return assigned.withColumn("cluster_inertia", own).withColumn("inertia", F.lit(total).cast("long"))
