"""Allocate source blocks to shards with the distribution of a full shuffle, using only counts.

The root of a binary tree over the shards holds every source's block quota. Each node fills its left
child to capacity with a sample from the multivariate hypergeometric distribution, and assigns the
remainder to its right child. Quotas and capacities are therefore met exactly, and each node can be
computed independently of its siblings. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirehouse.functions.columns import let
from hirehouse.llm.expressions import integer_divide, total, seeded_uniform

# Tail cutoff in standard deviations from the mean. Outcomes beyond it have negligible probability.
TAIL = 12
LEVELS_PER_STAGE = 6


def allocate_blocks(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Return ``[shard, source_no, first, count]`` given one ``[source_no, count]`` row per source.

    Each row assigns a shard ``count`` consecutive blocks of a source, starting at ``first``. A
    source's ranges are disjoint and cover its quota, and shard sizes differ by at most one block.
    """
    zero = F.lit(0).cast("long")
    share = F.struct(
        "source_no", zero.alias("first"), F.col("count").cast("long").alias("count")
    )
    nodes = quotas.agg(F.sort_array(F.collect_list(share)).alias("shares")).select(
        zero.alias("low"), F.lit(n_shards).cast("long").alias("high"), "shares"
    )
    children = F.inline(_split_node(seed))
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(children).filter(F.col("low") < F.col("high"))
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                quotas.sparkSession.sparkContext.defaultParallelism, "low"
            )
    return nodes.select(F.col("low").alias("shard"), F.inline("shares")).filter(
        F.col("count") > 0
    )


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample per-category counts for ``draws`` items drawn without replacement.

    Categories are sampled sequentially, each conditioned on the previous ones.
    """

    def make_state(
        remaining_population: Column, remaining_draws: Column, samples: Column
    ) -> Column:
        return F.struct(
            remaining_population.alias("left"),
            remaining_draws.alias("wanted"),
            samples.alias("drawn"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        category_seed = F.xxhash64(seed, F.size(acc["drawn"]))
        return let(
            hypergeometric(acc["left"], count, acc["wanted"], category_seed),
            lambda n_drawn: make_state(
                acc["left"] - count,
                acc["wanted"] - n_drawn,
                F.array_append(acc["drawn"], n_drawn),
            ),
        )

    initial_state = make_state(
        total(counts), draws.cast("long"), F.array().cast("array<long>")
    )
    return F.aggregate(counts, initial_state, sample_category)["drawn"]


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes among ``draws`` items drawn without replacement.

    Uses the Gumbel-max trick: a single pass computes each outcome's log-probability from the
    previous one, adds Gumbel noise, and keeps the argmax.
    """
    mean = draws * (successes / F.greatest(population, F.lit(1)))
    max_deviation = TAIL * (F.sqrt(mean) + 1)
    min_outcome = F.greatest(
        F.lit(0), draws - (population - successes), F.floor(mean - max_deviation)
    )
    max_outcome = F.least(draws, successes, F.ceil(mean + max_deviation))

    def make_state(
        log_weight: Column, outcome: Column, *other_candidates: Column
    ) -> Column:
        perturbed_log_weight = log_weight - F.log(-F.log(seeded_uniform(seed, outcome)))
        candidate = F.struct(
            perturbed_log_weight.alias("noisy"), outcome.alias("outcome")
        )
        best = (
            F.greatest(candidate, *other_candidates) if other_candidates else candidate
        )
        return F.struct(log_weight.alias("log_weight"), best.alias("best"))

    def update_state(acc: Column, k: Column) -> Column:
        pmf_ratio = (
            (successes - k + 1)
            / k
            * (draws - k + 1)
            / (population - successes - draws + k)
        )
        return make_state(acc["log_weight"] + F.log(pmf_ratio), k, acc["best"])

    final_state = F.aggregate(
        F.sequence(min_outcome + 1, max_outcome),
        make_state(F.lit(0.0), min_outcome),
        update_state,
    )
    return F.when(min_outcome < max_outcome, final_state["best"]["outcome"]).otherwise(
        min_outcome
    )


def _split_node(seed: int) -> Column:
    """Split a ``[low, high, shares]`` node into two children. A leaf's left child is empty."""
    low = F.col("low")
    high = F.col("high")
    shares = F.col("shares")
    mid = integer_divide(low + high, 2)
    left_capacity = integer_divide(total(shares["count"]) * (mid - low), high - low)

    def make_child(start: Column, stop: Column, child_shares: Column) -> Column:
        non_empty_shares = F.filter(child_shares, lambda share: share["count"] > 0)
        return F.struct(
            start.alias("low"), stop.alias("high"), non_empty_shares.alias("shares")
        )

    def get_right_share(share: Column, left_count: Column) -> Column:
        shifted_share = share.withField("first", share["first"] + left_count)
        return shifted_share.withField("count", share["count"] - left_count)

    return let(
        multivariate_hypergeometric(
            shares["count"], left_capacity, F.xxhash64(F.lit(seed), low, high)
        ),
        lambda left_counts: F.array(
            make_child(
                low,
                mid,
                F.zip_with(shares, left_counts, lambda s, n: s.withField("count", n)),
            ),
            make_child(mid, high, F.zip_with(shares, left_counts, get_right_share)),
        ),
    )
