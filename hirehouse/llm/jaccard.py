"""Exact Jaccard similarity self-join of documents on word shingles, using T-occurrence search.

1. Documents with identical shingle sets collapse into one node, so duplicates are never compared.
2. Nodes that share a prefix token (see ``shingles``) are assigned to a candidate block, or cell,
   keyed by their minimum ID. Linked nodes always share a cell. Nodes with no cell are skipped.
3. Large cells are split into shards, and each pair of shards is searched in a separate task.
4. Each task indexes one shard and finds the required overlaps with DivideSkip. Instead of pairs,
   it returns one row per linked node, with its link count and one node it is connected to.
5. A connected components pass merges the task results.

Counting links takes time proportional to their number. When only the groups are needed, all shards
first query just the cell's first shard, and further comparisons within the largest resulting
component are skipped. The cost of a very large near-duplicate group is then linear in its size.

Shingles are compared by 64-bit hash, and entire sets by 128-bit digest.
"""

from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirehouse.functions.columns import sum_where
from hirehouse.llm import arrays, documents
from hirehouse.llm.cluster import prepare_workers, checkpoint_and_clean_shuffle
from hirehouse.llm.divide_skip import InvertedIndex
from hirehouse.llm.documents import DOC_KEY
from hirehouse.llm.shingles import (
    min_required_overlap,
    compute_rare_prefixes,
    compute_shingle_sets,
)
from hirehouse.operators.identity import find_connected_components
from hirehouse.operators.skew import broadcast_if_small

DIGEST = ["digest_a", "digest_b"]
FOUND = "node long, root long, links long"
SHARD_NODES = 256
SHARD_SHINGLES = 500_000


def find_similarity_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``[doc_id, n_shingles, component_id, n_links]`` for each ``[doc_id, text]`` row.

    Two rows are linked if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``threshold``. ``n_links`` is the number of directly linked rows, and ``component_id`` is
    the minimum ID in the row's connected component, including its own.

    Text is split on ASCII whitespace, with A-Z lowercased, and is never truncated. A text with
    fewer than ``width`` words is one shingle. Null or blank text has no shingles and no links.
    Duplicate rows link to each other, while rows that share only an ID are treated separately.
    ``component_id`` is null only if every ID in the component is null. Other columns are ignored.
    """
    null_id = F.lit(documents.NULL_ID_ORDER)
    return _compute_components(docs, width, threshold, every_link=True).select(
        F.nullif("doc_order", null_id).alias("doc_id"),
        "n_shingles",
        F.nullif("leader.doc_order", null_id).alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum ID in each group defined by ``find_similarity_groups``.

    Exact duplicates are reduced to one row even if they have no words. Columns are unchanged.
    """
    components = _compute_components(docs, width, threshold, every_link=False)
    leaders = components.filter(F.col("leader") == F.struct(*DOC_KEY))
    deduped = documents.nest_columns(docs, *documents.key_columns()).dropDuplicates(
        DOC_KEY
    )
    return documents.unnest_columns(
        deduped.join(leaders.select(DOC_KEY).distinct(), DOC_KEY, "left_semi")
    )


def _compute_components(
    docs: DataFrame, width: int, threshold: float, every_link: bool
) -> DataFrame:
    """Return ``[*DOC_KEY, n_shingles, n_links, leader]``; ``leader`` is the component's minimum key.

    If ``every_link`` is false, the components are the same but ``n_links`` may be an undercount.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    prepare_workers(docs.sparkSession)
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    texts = documents.select_keyed_texts(docs)
    prefixes = checkpoint_and_clean_shuffle(
        compute_rare_prefixes(texts, width, threshold_ratio)
    )
    nodes = checkpoint_and_clean_shuffle(
        prefixes.filter(F.col("n_shingles") > 0)
        .groupBy(*DIGEST, "n_shingles")
        .agg(
            F.min(F.struct(*DOC_KEY)).alias("first"),
            F.count("*").alias("copies"),
            F.first("prefix").alias("prefix"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _assign_cells(nodes)

    def find_matches(assignments: DataFrame) -> DataFrame:
        return _search_cells(texts, nodes, assignments, width, threshold_ratio)

    matches = find_matches(_assign_shards(members, first_shard_only=not every_link))
    if (
        not every_link
        and not (unresolved := _find_unresolved_members(members, matches)).isEmpty()
    ):
        matches = matches.union(find_matches(_assign_shards(unresolved)))
    linked_sets = broadcast_if_small(_summarize_linked_sets(nodes, matches))
    return prefixes.join(linked_sets, DIGEST, "left").select(
        *DOC_KEY,
        "n_shingles",
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("leader", F.struct(*DOC_KEY)).alias("leader"),
    )


def _assign_cells(nodes: DataFrame) -> DataFrame:
    """Return ``[cell, node, n_shingles, is_open]`` for candidate nodes, with ``is_open`` true."""
    postings = nodes.select("node", "n_shingles", F.explode("prefix").alias("token"))
    token_cells = (
        postings.groupBy("token")
        .agg(F.min("node").alias("cell"), F.max("node").alias("greatest"))
        .filter(F.col("cell") < F.col("greatest"))
        .select("token", "cell")
    )
    members = (
        postings.join(token_cells.hint("rebalance"), "token").drop("token").distinct()
    )
    return checkpoint_and_clean_shuffle(members).withColumn("is_open", F.lit(True))


def _assign_shards(members: DataFrame, first_shard_only: bool = False) -> DataFrame:
    """Return ``[node, places]``: per cell, the node's shard and how many shards it is paired with.

    Open (unresolved) members get the lowest shard numbers and are compared with all others. Closed
    members are already known to be connected, so they are compared only with open ones.
    """
    is_open = F.col("is_open")
    n_open = F.col("n_open")
    n_closed = F.col("n_closed")
    shard_counts = members.groupBy("cell").agg(
        _required_shard_count(is_open).alias("n_open"),
        _required_shard_count(~is_open).alias("n_closed"),
    )
    node_hash = F.xxhash64("node")
    shard = F.when(is_open, F.pmod(node_hash, n_open)).otherwise(
        n_open + F.pmod(node_hash, n_closed)
    )
    n_pairs = F.when(is_open, n_open + n_closed).otherwise(n_open)
    if first_shard_only:
        n_pairs = F.when(shard == 0, n_pairs).otherwise(1)
    assignment = F.struct("cell", shard.alias("shard"), n_pairs.alias("meets"))
    active_members = members.join(shard_counts.hint("rebalance"), "cell").filter(
        n_open > 0
    )
    return active_members.groupBy("node").agg(
        F.collect_list(assignment).alias("places")
    )


def _required_shard_count(condition: Column) -> Column:
    """Return the number of shards needed for the members of a cell that match ``condition``."""
    shards_by_shingles = sum_where("n_shingles", condition) / SHARD_SHINGLES
    return F.ceil(F.greatest(F.count_if(condition) / SHARD_NODES, shards_by_shingles))


def _search_cells(
    texts: DataFrame,
    nodes: DataFrame,
    assignments: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Search each shard pair, using one text per node, and return ``[node, root, links]``."""
    assigned_nodes = assignments.join(nodes, "node").select(
        "first.*", "node", "copies", "places"
    )
    return checkpoint_and_clean_shuffle(
        texts.join(broadcast_if_small(assigned_nodes), DOC_KEY)
        .dropDuplicates(["node"])
        .select(
            "node",
            "copies",
            "text",
            F.col("places.cell").alias("cells"),
            F.inline("places"),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1)))
        .withColumn("indexed", F.least("shard", "other"))
        .withColumn("asking", F.greatest("shard", "other"))
        .groupBy("cell", "indexed", "asking")
        .applyInArrow(lambda table: _search_shard_pair(table, width, threshold), FOUND)
    )


def _find_unresolved_members(members: DataFrame, matches: DataFrame) -> DataFrame:
    """Return members of multi-shard cells, marked open if outside the cell's largest component."""
    shard_counts = members.groupBy("cell").agg(
        _required_shard_count(F.lit(True)).alias("shards")
    )
    multi_shard_cells = checkpoint_and_clean_shuffle(
        shard_counts.filter(F.col("shards") > 1)
    )
    if multi_shard_cells.isEmpty():
        return members.limit(0)
    labelled = (
        members.join(multi_shard_cells, "cell", "left_semi")
        .join(_find_component_roots(matches), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    sizes = labelled.groupBy("cell", "root").count()
    largest = sizes.groupBy("cell").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    is_open = (F.col("root") != F.col("largest")).alias("is_open")
    with_largest = labelled.join(largest.hint("rebalance"), "cell")
    return checkpoint_and_clean_shuffle(
        with_largest.select("cell", "node", "n_shingles", is_open)
    )


def _find_component_roots(matches: DataFrame) -> DataFrame:
    """Return ``[node, root]`` for each node connected to a node with a lower ID."""
    endpoints = F.greatest("node", "root").alias("high"), F.least("node", "root").alias(
        "low"
    )
    return find_connected_components(matches.select(*endpoints)).toDF("node", "root")


def _summarize_linked_sets(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``[*DIGEST, n_links, leader]`` for shingle sets that have a duplicate or a link."""
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    linked = (
        nodes.join(link_counts, "node", "left")
        .join(_find_component_roots(matches), "node", "left")
        .select(
            *DIGEST,
            "first",
            F.coalesce("root", "node").alias("root"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )
    leaders = linked.groupBy("root").agg(F.min("first").alias("leader"))
    return linked.join(leaders.hint("rebalance"), "root").select(
        *DIGEST, "n_links", "leader"
    )


def _search_shard_pair(table: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Index one shard of a cell and query it with the nodes of the same or another shard."""
    cell, index_shard, query_shard = (
        table[name][0].as_py() for name in ("cell", "indexed", "asking")
    )
    node_ids, copies, shards = (
        table[name].to_numpy() for name in ("node", "copies", "shard")
    )
    hashes, set_ids = compute_shingle_sets(table["text"].combine_chunks(), width)
    sizes = np.bincount(set_ids, minlength=len(table))
    sets = np.split(
        hashes[np.argsort(set_ids, kind="stable")],
        arrays.lengths_to_offsets(sizes)[1:-1],
    )
    in_index = shards == index_shard
    index = InvertedIndex(
        hashes[in_index[set_ids]], set_ids[in_index[set_ids]], len(table)
    )
    skip_pair = _share_an_earlier_cell(table["cells"].to_pylist(), cell)
    min_sizes = min_required_overlap(sizes, threshold)
    overlap_ratio = threshold / (1 + threshold)

    n_links = np.zeros(len(table), np.int64)
    roots = np.arange(len(table))
    for query in np.flatnonzero(shards == query_shard):
        eligible = (
            in_index
            & ~skip_pair[query]
            & (sizes >= min_sizes[query])
            & (min_sizes <= sizes[query])
        )
        candidates = np.flatnonzero(
            eligible[:query] if index_shard == query_shard else eligible
        )
        if not len(candidates):
            continue
        min_overlaps = min_required_overlap(sizes + sizes[query], overlap_ratio)
        matches, overlaps = index.search(
            sets[query], int(min_overlaps[candidates].min()), candidates
        )
        matches = matches[overlaps >= min_overlaps[matches]]
        n_links[query] += copies[matches].sum()
        n_links[matches] += copies[query]
        roots[np.isin(roots, roots[matches])] = roots[query]
    return pa.table(
        {"node": node_ids, "root": node_ids[roots], "links": n_links}
    ).filter(n_links > 0)


def _share_an_earlier_cell(cells: list[list[int]], cell: int) -> np.ndarray:
    """Flag node pairs that also share a lower cell. A link counts only in the lowest shared cell."""
    members_by_cell = defaultdict(list)
    for member, member_cells in enumerate(cells):
        for other_cell in member_cells:
            if other_cell < cell:
                members_by_cell[other_cell].append(member)
    shares_cell = np.zeros((len(cells), len(cells)), bool)
    for members in members_by_cell.values():
        shares_cell[np.ix_(members, members)] = True
    return shares_cell
