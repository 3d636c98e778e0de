import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from hirehouse.errors import HirehouseError
from hirehouse.llm import mixing, splitting_tree
from hirehouse.llm.plans import default_recipe
from hirehouse.sources.local_rows import create_local_df
from tests.llm.corpus import (
    make_docs_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_row_counts, rows_of

SOURCE_DOCUMENT_DDL = "doc_id long, text string, source string"


def make_corpus():
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["Zed", "a", "a", "é", None]
    rows = [
        (n, generate_text(rng.randint(1, 30), n), rng.choice(sources))
        for n in range(600)
    ]
    edge_case_rows = [(600, None, "a"), (601, " ", "blank"), (None, "no id", "hot")]
    return [*rows, *edge_case_rows, (603, generate_text(900, 0), "hot"), rows[0]]


def reference_budget_allocation(source_sizes, weights, budget, max_epochs):
    targets = {}
    while len(targets) < len(source_sizes):
        unallocated = [source for source in source_sizes if source not in targets]
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        capped_targets = {
            s: max_epochs * source_sizes[s]
            for s in unallocated
            if scale * weights[s] > max_epochs * source_sizes[s]
        }
        targets |= capped_targets or {
            source: scale * weights[source] for source in unallocated
        }
    return targets


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    category_sizes = [5, 3, 4]
    n_draws = 6
    n_trials = 20_000
    counts_col = F.lit(category_sizes).cast("array<long>")
    sample_col = splitting_tree.multivariate_hypergeometric(
        counts_col, F.lit(n_draws), F.col("id")
    )
    outcome_counts = Counter(
        tuple(row[0]) for row in spark.range(n_trials).select(sample_col).collect()
    )
    for outcome, observed_count in outcome_counts.items():
        probability = math.prod(map(math.comb, category_sizes, outcome)) / math.comb(
            sum(category_sizes), n_draws
        )
        assert sum(outcome) == n_draws
        assert abs(observed_count - n_trials * probability) < 4 * math.sqrt(
            n_trials * probability
        )


@pytest.mark.parametrize("shards", [1, 7, 100])
def test_block_allocation_meets_quotas_and_balances_shards(spark, shards):
    quotas = {0: 1000, 1: 1, 2: 0, 3: 77}
    quotas_df = create_local_df(spark, quotas.items(), "source_no int, count long")
    allocations = rows_of(splitting_tree.allocate_blocks(quotas_df, shards, seed=3))
    blocks = [
        (shard, s, start + n)
        for shard, s, start, count in allocations
        for n in range(count)
    ]
    shard_sizes = Counter(shard for shard, _, _ in blocks)
    assert sorted(b[1:] for b in blocks) == [
        (s, n) for s, q in quotas.items() for n in range(q)
    ]
    assert set(shard_sizes) == set(range(shards))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1


def test_mix_meets_redistributed_targets_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCKS_PER_GROUP", 4)
    rows = make_corpus()
    recipe = replace(default_recipe(), shard_words=3000, block_words=200)
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rows, SOURCE_DOCUMENT_DDL), "size", "shard", "epoch"
    )
    report = mixing.mix_report(docs_df, recipe).collect()

    source_sizes = defaultdict(int)
    sampled_words = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    weights = dict(zip(["Zed", "a", "blank", "hot", "é", None], [3, 1, 2] * 2))
    targets = reference_budget_allocation(
        source_sizes, weights, 1.5 * sum(source_sizes.values()), 2
    )
    assert len(report) == len(rows)
    for row in report:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 30 for source, target in targets.items()
    )

    mixed_df = mixing.mix_documents(docs_df.repartition(5), recipe, label_shards=True)
    assignments_df = mixed_df.select("doc_id", "shard", F.spark_partition_id(), "epoch")
    assert collect_row_counts(assignments_df) == Counter(
        (r.doc_id, shard, shard, "clutter") for r in report for shard in r.shards
    )
    first_shard_sources = [row.source for row in mixed_df.collect() if row.shard == 0]
    assert (
        sum(a != b for a, b in zip(first_shard_sources, first_shard_sources[1:]))
        > len(first_shard_sources) / 3
    )


def test_excludes_unlisted_sources_and_preserves_columns(spark):
    rows = [(1, "a b", "kept"), (2, "c d", "other"), (3, "e", None)]
    recipe = mixing.Recipe(mixing.weights_by_name({"kept": 1, None: 1}), budget=5)
    docs_df = make_docs_df(spark, rows, SOURCE_DOCUMENT_DDL)
    assert collect_row_counts(mixing.mix_documents(docs_df, recipe)) == Counter(
        rows[::2]
    )
    with pytest.raises(HirehouseError, match="max_sources"):
        mixing.mix_report(docs_df, replace(recipe, max_sources=2))


def test_empty_input_returns_empty_report(spark):
    assert (
        mixing.mix_report(
            make_docs_df(spark, [], SOURCE_DOCUMENT_DDL), default_recipe()
        ).count()
        == 0
    )
