"""Entity resolution for people recorded under multiple ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirehouse.operators.skew import broadcast_if_few, broadcast_if_small
from hirehouse.sources.scratch import checkpoint_and_measure


def resolve_identities(hires: DataFrame) -> DataFrame:
    """Return ``[id, person_id, group_size]`` per id, with the group's minimum id as ``person_id``.

    Two ids are linked if they have rows with the same hire time and name, ignoring case and leading
    or trailing spaces. Matching is transitive. Each id is linked only to the minimum id with the
    same match key, rather than pairwise, so the link count never exceeds the row count.
    """
    valid_hires = hires.filter(F.col("id").isNotNull())
    match_keys = ["datetime", "name"]
    normalised = valid_hires.select(
        "id", "datetime", F.lower(F.trim("name")).alias("name")
    ).filter(F.col("datetime").isNotNull() & (F.col("name") != ""))
    duplicate_keys = (
        normalised.groupBy(match_keys)
        .agg(F.min("id").alias("low"), F.max("id").alias("greatest"))
        .filter(F.col("low") < F.col("greatest"))
        .drop("greatest")
    )
    links = normalised.join(broadcast_if_small(duplicate_keys), match_keys).select(
        F.col("id").alias("high"), "low"
    )
    components = find_connected_components(links).toDF("id", "person_id")
    group_sizes = components.groupBy("person_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    id_mapping = (
        valid_hires.select("id", F.col("id").alias("person_id"))
        .union(components)
        .groupBy("id")
        .agg(F.min("person_id").alias("person_id"))
    )
    return id_mapping.join(broadcast_if_small(group_sizes), "person_id", "left").select(
        "id", "person_id", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Rewrite ``[high, low]`` links until every node points directly to its component's minimum.

    A node's parent is its smallest neighbour. Each iteration shortcuts the parent link to the
    grandparent and moves every other link to the parents of its endpoints, following Liu and
    Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components". Path lengths shrink
    geometrically and the link count never increases.
    """
    high, low = F.col("high"), F.col("low")
    is_parent_link = low == F.col("high_parent")
    src = F.when(is_parent_link, high).otherwise(F.col("high_parent"))
    dst = F.coalesce("low_parent", low)
    metric_exprs = {"links": F.count("*"), "unsettled": F.count_if(~F.col("settled"))}
    links = links.filter(high > low).distinct().withColumn("settled", F.lit(False))
    while True:
        links, metrics = checkpoint_and_measure(links, **metric_exprs)
        links = links.filter(high > low).drop("settled")
        if not metrics["unsettled"]:
            return links
        parents = broadcast_if_few(
            links.groupBy(high).agg(F.min(low)), at_most=metrics["links"]
        )
        links = (
            links.join(parents.toDF("high", "high_parent"), "high")
            .join(parents.toDF("low", "low_parent"), "low", "left")
            .groupBy(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
            .agg(F.bool_and(is_parent_link & (dst == low)).alias("settled"))
        )
