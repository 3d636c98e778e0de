"""Mixing sources to target weights and dealing the mix over shards, in built-in functions only.

1. The word budget is shared by weight. No source gives more than ``max_epochs`` times its size;
   what it cannot give is shared among the others.
2. Each epoch over a source permutes its documents by a seeded hash and cuts them into blocks. The
   source's quota is its whole epochs and as many blocks of the next as reach the target. The last
   block is filled document by document, so the target is met as nearly as whole documents allow.
3. A splitting tree (see ``splitting_tree``) gives each shard disjoint ranges of those blocks.
4. Each shard is shuffled on its own.

Only per-source totals ever meet in one task, and no source is sorted or collected as a whole.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirehouse.errors import HirehouseError
from hirehouse.llm import documents
from hirehouse.llm.cluster import checkpoint_and_clean_shuffle
from hirehouse.llm.documents import DOC_KEY
from hirehouse.llm.expressions import integer_divide, seeded_uniform
from hirehouse.llm.splitting_tree import allocate_blocks
from hirehouse.operators.skew import broadcast_if_few
from hirehouse.sources.scratch import checkpoint_and_measure

UNIT = [*DOC_KEY, "source_hash"]
BLOCKS_PER_GROUP = 2**14


@dataclass(frozen=True)
class Recipe:
    """What to mix, and how to lay it out.

    ``weight`` is an expression over ``source`` and ``source_no``, its place from 0 among the
    sources in code point order, null last. ``budget`` is the size of the mix as a multiple of the
    input's. More than ``max_sources`` sources are an error, which bounds the per-source tables.
    """

    weight: Column
    budget: float = 1.0
    max_epochs: int = 1
    shard_words: int = 2**22
    block_words: int = 2**14
    max_sources: int = 100_000
    seed: int = 0


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """A weight for each named source, and ``default`` for all others."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return F.coalesce(*cases, F.lit(float(default)))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """These weights over the sources in their order, repeating."""
    return F.get(F.lit([float(w) for w in weights]), F.col("source_no") % len(weights))


def mix_documents(
    docs: DataFrame, recipe: Recipe, label_shards: bool = False
) -> DataFrame:
    """The mix of ``[doc_id, text, source]``: each whole row once per time that it is drawn.

    Each shard is one partition, in shuffled order. The same input and recipe always give the same
    mix. Columns pass through unchanged; ``label_shards`` adds or replaces a column ``shard``.

    A null source is a source of its own. A null or blank text has size 0 and is never drawn. Rows
    that repeat id, text and source are drawn together. A source whose weight is null or not
    positive gives nothing. No document is cut, however long.
    """
    plan = _MixPlan(docs, recipe)
    rows = documents.nest_columns(docs, *documents.key_columns(), _source_hash())
    shuffled = (
        rows.join(broadcast_if_few(plan.draws, plan.max_draws), UNIT)
        .repartitionById(plan.shards, F.col("shard").cast("int"))
        .sortWithinPartitions(F.xxhash64(F.lit(~recipe.seed), "epoch", *UNIT))
    )
    return documents.unnest_columns(
        shuffled, **({"shard": F.col("shard")} if label_shards else {})
    )


def mix_report(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """What ``mix_documents`` takes of every row, without moving the texts.

    ``[doc_id, size, source_size, target, taken, source, shards]``: sizes are words, ``taken``
    counts repeats, and ``shards`` has the shard of each draw.
    """
    plan = _MixPlan(docs, recipe)
    drawn = plan.draws.groupBy(UNIT).agg(
        F.sort_array(F.collect_list("shard")).alias("shards")
    )
    shards = F.coalesce("shards", F.array().cast("array<long>"))
    return (
        plan.sized.join(plan.per_source(plan.sources.drop("source")), "source_hash")
        .join(drawn, UNIT, "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size(shards)).alias("taken"),
            "source",
            shards.alias("shards"),
        )
    )


class _MixPlan:
    """The rows' sizes, the sources' targets, and ``draws``: ``[*UNIT, epoch, shard]``."""

    def __init__(self, docs: DataFrame, recipe: Recipe):
        self._recipe = recipe
        self.sized = checkpoint_and_clean_shuffle(
            docs.select(
                "doc_id",
                F.col("source").cast("string"),
                *documents.key_columns(),
                _source_hash(),
                documents.word_count(F.col("text")).alias("size"),
            )
        )
        totals, measured = checkpoint_and_measure(
            self.sized.groupBy("source", "source_hash").agg(
                F.sum("size").alias("source_size"), F.count("*").alias("rows")
            ),
            sources=F.count("*"),
            documents=F.zeroifnull(F.sum("rows")),
            words=F.zeroifnull(F.sum("source_size")),
        )
        if measured["sources"] > recipe.max_sources:
            raise HirehouseError(
                f"more than {recipe.max_sources} sources; raise max_sources"
            )
        self._n_sources = measured["sources"]
        budget = recipe.budget * measured["words"]
        self.max_draws = measured["documents"] * recipe.max_epochs
        self.shards = 1 + int(budget // recipe.shard_words)
        self.sources = checkpoint_and_clean_shuffle(self._targets(totals, budget))
        self.draws = self._dealt(checkpoint_and_clean_shuffle(self._chosen()))

    def per_source(self, table: DataFrame) -> DataFrame:
        """A table with a row of numbers per source, ready to be joined."""
        return broadcast_if_few(table, self._n_sources)

    def _targets(self, totals: DataFrame, budget: float) -> DataFrame:
        """Add ``source_no`` and ``target``.

        Sources fill up in the order of ceiling over weight. If those before one are full, the
        others share the rest at some number of words per weight; the greatest of these is the true
        one.
        """
        by_name = Window.orderBy(F.col("source").asc_nulls_last())
        weight = F.col("weight")
        ceiling = F.col("source_size") * self._recipe.max_epochs
        usable = F.when(weight > 0, ceiling).otherwise(0)
        filling = Window.orderBy(F.try_divide(ceiling, weight), "source_no")
        given = F.sum(usable).over(filling.rowsBetween(Window.unboundedPreceding, -1))
        emptying = Window.orderBy(
            F.try_divide(ceiling, weight).desc(), F.desc("source_no")
        )
        sharing = F.sum(weight).over(emptying.rowsBetween(Window.unboundedPreceding, 0))
        level = F.zeroifnull(F.max("level").over(Window.partitionBy()))
        return (
            totals.withColumn("source_no", F.row_number().over(by_name) - 1)
            .withColumn(
                "weight", F.greatest(self._recipe.weight.cast("double"), F.lit(0.0))
            )
            .withColumn("level", F.try_divide(budget - F.zeroifnull(given), sharing))
            .withColumn("target", F.least(ceiling.cast("double"), weight * level))
            .select("source", "source_hash", "source_no", "source_size", "target")
        )

    def _chosen(self) -> DataFrame:
        """``[*UNIT, epoch, source_no, block]`` for every draw; blocks count on through epochs."""
        recipe, size = self._recipe, F.col("source_size")
        n_blocks = F.ceil(size / recipe.block_words)
        last_epoch = integer_divide(F.col("wanted") - 1, size)
        place = seeded_uniform(F.lit(recipe.seed), F.col("epoch"), *map(F.col, UNIT))
        offered = checkpoint_and_clean_shuffle(
            self.sized.filter(F.col("size") > 0)
            .groupBy(UNIT)
            .agg(F.sum("size").alias("words"))
            .join(self.per_source(self.sources.drop("source")), "source_hash")
            .withColumn("wanted", F.round("target").cast("long"))
            .filter(F.col("wanted") > 0)
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
            .withColumn("place", place)
            .withColumn(
                "block", F.col("epoch") * n_blocks + F.floor(F.col("place") * n_blocks)
            )
            .withColumn("group", integer_divide(F.col("block"), BLOCKS_PER_GROUP))
            .drop("source_size", "target")
        )
        # The block that reaches the target is found in two steps, so that no running total has to
        # pass over all blocks of a large source.
        group = F.col("group")
        block = F.col("block")
        crossing = F.col("crossing")
        last_groups = self._with_crossing(offered, offered, "group").filter(
            group == crossing
        )
        placed = self._with_crossing(offered, last_groups, "block")
        columns = [*UNIT, "epoch", "source_no", "block"]
        last_blocks = _fill_remaining_quota(placed.filter(block == crossing))
        return (
            placed.filter(block < crossing)
            .select(columns)
            .union(last_blocks.select(columns))
        )

    def _with_crossing(
        self, offered: DataFrame, undecided: DataFrame, step: str
    ) -> DataFrame:
        crossings = self.per_source(
            checkpoint_and_clean_shuffle(_find_cutoff_step(undecided, step))
        )
        return offered.drop("wanted").join(crossings, "source_no")

    def _dealt(self, chosen: DataFrame) -> DataFrame:
        quotas = chosen.groupBy("source_no").agg((F.max("block") + 1).alias("count"))
        numbers = F.sequence("first", F.col("first") + F.col("count") - 1)
        blocks = allocate_blocks(quotas, self.shards, self._recipe.seed).select(
            "shard", "source_no", F.explode(numbers).alias("block")
        )
        # The tree grows from a single row, so the planner would take it for small at any size.
        dealt = chosen.join(blocks.hint("shuffle_merge"), ["source_no", "block"])
        return dealt.select(*UNIT, "epoch", "shard")


def _find_cutoff_step(offered: DataFrame, step: str) -> DataFrame:
    """``[source_no, crossing, wanted]``: the step that reaches the target, and its part."""
    earlier = Window.partitionBy("source_no").orderBy(step)
    before = F.zeroifnull(
        F.sum("words").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    )
    return (
        offered.groupBy("source_no", "wanted", step)
        .agg(F.sum("words").alias("words"))
        .withColumn("wanted", F.col("wanted") - before)
        .filter(F.col("wanted").between(1, F.col("words")))
        .select("source_no", F.col(step).alias("crossing"), "wanted")
    )


def _fill_remaining_quota(last_blocks: DataFrame) -> DataFrame:
    """From each block, every document that still fits, then the least other if that is nearer."""
    entries = F.col("entries")

    def state(wanted: Column, taken: Column, spare: Column) -> Column:
        return F.struct(
            wanted.alias("wanted"), taken.alias("taken"), spare.alias("spare")
        )

    def offer(fill: Column, entry: Column) -> Column:
        wanted = fill["wanted"]
        taken = fill["taken"]
        spare = fill["spare"]
        accepted = state(wanted - entry["words"], F.array_append(taken, entry), spare)
        passed_over = state(wanted, taken, F.least(spare, entry))
        return F.when(entry["words"] <= wanted, accepted).otherwise(passed_over)

    def finish(fill: Column) -> Column:
        is_nearer = fill["spare"]["words"] < 2 * fill["wanted"]
        topped_up = F.array_append(fill["taken"], fill["spare"])
        return F.when(is_nearer, topped_up).otherwise(fill["taken"])

    entry = F.struct("words", *UNIT, "epoch").alias("entry")
    in_order = F.sort_array(F.collect_list(F.struct("place", entry)))["entry"]
    start = state(F.col("wanted"), F.slice(entries, 1, 0), F.get(entries, -1))
    return (
        last_blocks.groupBy("source_no", "block", "wanted")
        .agg(in_order.alias("entries"))
        .select(
            "source_no", "block", F.inline(F.aggregate(entries, start, offer, finish))
        )
    )


def _source_hash() -> Column:
    """Tells sources apart, null among them, in a column that joins and broadcasts cheaply."""
    return F.xxhash64(F.col("source").cast("string")).alias("source_hash")
