"""Cluster departments by job mix using k-means (Lloyd's algorithm).

A department's profile is its share of hires per job id. Profiles and centroids stay in long format,
one row per department and job, so no feature vector is assembled and any number of job ids is
supported. Hires are scanned once; each iteration runs on the profile rows and collects only two
metrics per cluster to the driver.
MLlib's k-means is not used because its result depends on partitioning and may have empty clusters.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirehouse.errors import HirehouseError
from hirehouse.functions.columns import built_once, sum_where
from hirehouse.sources.scratch import checkpoint, checkpoint_and_measure

CELL_COLUMNS = ("department_id", "job_id", "share", "hires", "norm", "is_first")
MAX_PASSES = 1000
# Squared distances within this tolerance count as equal, so summation order cannot break ties.
TOLERANCE = 1e-14


class _ClusterState(NamedTuple):
    """Cluster sizes, squared norms of their summed profiles, and the number of reassignments."""

    members: list[int]
    summed_norms: list[float]
    moved: int


def cluster_by_job_mix(hires: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Return deterministic cluster assignments as ``[department_id, hires, cluster_id, distance]``.

    Produces ``num_clusters`` non-empty clusters, or one per distinct profile if that is fewer.
    ``cluster_id`` is the cluster's minimum department id, and ``distance`` is the Euclidean
    distance to its centroid (the unweighted mean of its profiles). Every department is assigned
    to its nearest centroid.
    """
    profiles = checkpoint(_build_job_profiles(hires))
    seeds = _seeds(profiles, num_clusters)
    department_id = F.col("department_id")
    cluster = F.col("cluster")
    assign_clusters = _make_assignment_step(max(len(seeds), 1))
    null_label = F.lit(None).cast("int")
    label = F.coalesce(
        *(F.when(department_id == seed, i) for i, seed in enumerate(seeds)), null_label
    )
    sq_distance = F.get("distances", cluster)
    profiles = profiles.withColumn("cluster", null_label)
    for _ in range(MAX_PASSES):
        profiles, state = assign_clusters(profiles, label)
        profiles = profiles.withColumn("distances", _squared_distances(state))
        departments = profiles.filter("is_first")
        if seeds and 0 in state.members:
            farthest = departments.orderBy(
                sq_distance.cast("float").desc_nulls_first(), department_id
            ).first()
            is_farthest = department_id == farthest.department_id
            label = F.when(is_farthest, state.members.index(0)).otherwise(cluster)
        elif state.moved:
            label = _nearest_cluster(len(seeds))
        else:
            cluster_ids = departments.groupBy(cluster).agg(
                F.min(department_id).alias("cluster_id")
            )
            distance = (
                F.when(sq_distance > TOLERANCE, F.sqrt(sq_distance))
                .otherwise(0.0)
                .alias("distance")
            )
            assignments = departments.join(cluster_ids, "cluster")
            return assignments.select(department_id, "hires", "cluster_id", distance)
    raise HirehouseError(f"the clusters did not settle in {MAX_PASSES} passes")


def _build_job_profiles(hires: DataFrame) -> DataFrame:
    """Compute ``share`` per department and job, with the profile's squared ``norm`` on each row."""
    department_window = Window.partitionBy("department_id")
    return (
        hires.filter(F.col("department_id").isNotNull() & F.col("job_id").isNotNull())
        .groupBy("department_id", "job_id")
        .count()
        .withColumn("hires", F.sum("count").over(department_window))
        .withColumn(
            "is_first", F.col("job_id") == F.min("job_id").over(department_window)
        )
        .withColumn("share", F.col("count") / F.col("hires"))
        .withColumn(
            "norm", F.sum(F.col("share") * F.col("share")).over(department_window)
        )
        .select(*CELL_COLUMNS)
    )


def _seeds(profiles: DataFrame, num_clusters: int) -> list[int]:
    """Select large departments with distinct profiles as seeds, preferring different top jobs."""
    fingerprints = profiles.groupBy("department_id", "hires").agg(
        F.bit_xor(F.xxhash64("job_id", "share")).alias("fingerprint"),
        F.max_by("job_id", F.struct("share", "job_id")).alias("top_job"),
    )
    largest = F.min(F.struct((-F.col("hires")).alias("size"), "department_id")).alias(
        "largest"
    )
    rank = F.row_number().over(Window.partitionBy("top_job").orderBy("largest"))
    ranked = (
        fingerprints.groupBy("top_job", "fingerprint")
        .agg(largest)
        .withColumn("place", rank)
    )
    return [
        row.largest.department_id
        for row in ranked.orderBy("place", "largest").take(num_clusters)
    ]


def _make_assignment_step(
    k: int,
) -> Callable[[DataFrame, Column], tuple[DataFrame, _ClusterState]]:
    """Build a function that applies new cluster labels and computes the resulting cluster metrics.

    It adds ``dots``, the dot products of each profile with each cluster's summed profiles.
    """
    job_window = Window.partitionBy("job_id")
    department_window = Window.partitionBy("department_id")
    share = F.col("share")
    is_first = F.col("is_first")
    cluster_masks = [F.col("cluster") == i for i in range(k)]
    share_sums = F.array(
        *(sum_where("share", mask).over(job_window) for mask in cluster_masks)
    )
    dot_products = F.array(
        *(F.sum(share * F.get("sums", i)).over(department_window) for i in range(k))
    )
    metric_exprs = {
        "moved": F.count_if(is_first & ~F.equal_null("cluster", "previous"))
    }
    for i, mask in enumerate(cluster_masks):
        metric_exprs[f"members_{i}"] = F.count_if(is_first & mask)
        metric_exprs[f"norm_{i}"] = F.sum(F.when(is_first & mask, F.get("dots", i)))

    def assign_clusters(
        profiles: DataFrame, label: Column
    ) -> tuple[DataFrame, _ClusterState]:
        scored = (
            profiles.select(
                *CELL_COLUMNS,
                F.col("cluster").alias("previous"),
                label.alias("cluster"),
            )
            .withColumn("sums", share_sums)
            .withColumn("dots", dot_products)
            .drop("sums")
        )
        checkpointed, metrics = checkpoint_and_measure(scored, **metric_exprs)
        sizes = [metrics[f"members_{i}"] for i in range(k)]
        norms = [metrics[f"norm_{i}"] or 0.0 for i in range(k)]
        return checkpointed, _ClusterState(sizes, norms, metrics["moved"])

    return assign_clusters


def _squared_distances(state: _ClusterState) -> Column:
    """Return a profile's squared distance to each centroid, with null for empty clusters."""
    norm = F.col("norm")
    distances = [
        (
            norm - F.get("dots", i) * (2 / size) + state.summed_norms[i] / size**2
            if size
            else F.lit(None).cast("double")
        )
        for i, size in enumerate(state.members)
    ]
    return F.array(*distances)


@built_once
def _nearest_cluster(k: int) -> Column:
    """Return the nearest cluster. Ties go to the current cluster, then to the lowest index."""
    threshold = F.array_min("distances") + TOLERANCE
    candidates = [F.col("cluster"), *map(F.lit, range(k))]
    return F.coalesce(
        *(F.when(F.get("distances", i) <= threshold, i) for i in candidates)
    )
