"""Mix sources by target weight into shards that are each representative of the whole mix.

Each source's documents are hashed into blocks, which are reshuffled for every epoch. A source's
quota is the blocks needed to reach its target size. A tree of multivariate hypergeometric draws
splits the quotas across shards, so every shard gets a disjoint, contiguous range of each source's
block order. Each shard is then shuffled independently.

Planning uses only ids and sizes. Document text is shuffled only in `mixed_documents`.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clickrank.llm.frames import (
    integers,
    temp_column_name,
    store,
    deduplicate_documents,
    with_fields,
)
from clickrank.llm.kernels.splitting import descend_rows
from clickrank.operators.joins import lookup
from clickrank.operators.ordering import with_row_number, exclusive_running_sum

WORD = r"[^\x20\x09-\x0D]+"
LEVELS_PER_TASK = 8


@dataclass(frozen=True)
class MixSettings:
    """Size and sharding settings for a mix.

    Attributes:
        share: Word budget of the mix, as a multiple of the total input word count.
        max_epochs: Maximum number of times a document is sampled.
        block_words: Mean words per block, the unit of shard assignment.
        shard_words: Target words per shard once there are more than `min_shards` shards.
        min_shards: Minimum number of shards, capped at the number of blocks.
        seed: Random seed. The same seed and documents give the same mix on any cluster.
        n_trees: Number of splitting trees that the sources are partitioned across. Affects shard
            assignment, but not which documents are sampled.
        max_tree_sources: Maximum sources per tree, whose root is one row with 16 bytes per source.
            A mix that exceeds the limit fails and needs more trees.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 4096
    shard_words: int = 1 << 24
    min_shards: int = 256
    seed: int = 0
    n_trees: int = 1
    max_tree_sources: int = 1 << 22

    def __post_init__(self) -> None:
        sizes = (
            self.max_epochs,
            self.block_words,
            self.shard_words,
            self.min_shards,
            self.n_trees,
        )
        if min(sizes) < 1 or min(self.share, self.seed) < 0:
            raise ValueError(
                "sizes must be positive; share and seed must not be negative"
            )


@dataclass(frozen=True)
class Mix:
    """A planned mix.

    Attributes:
        docs: The input documents of the plan.
        targets: One row per document: doc_id, source, size, source_size and the source's target.
        placements: One row per sample: doc_id and 0-based epoch, shard and position.
    """

    docs: DataFrame
    targets: DataFrame
    placements: DataFrame


def cycling_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Return (source, weight), repeating `cycle` over sources in code point order, nulls last."""
    sources = store(docs.select("source").distinct(), "sources")
    sources = sources.withColumn("unnamed", col("source").isNull())
    ranked = with_row_number(
        sources, ["unnamed", "source"], "rank", at_most=sources.count()
    )
    weight = get(lit([float(w) for w in cycle]), (col("rank") % len(cycle)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> Mix:
    """Plan a mix of `docs` (doc_id, text, source) by `weights` (source, weight).

    Sizes are word counts, split on ASCII whitespace. The budget is allocated to sources by weight,
    with each target capped at `max_epochs` times the source's size and the excess redistributed.
    Documents are sampled whole, so a source misses its target by at most half of one of its
    documents. No document is repeated until every document in its source has been sampled.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and a
    source with several weights uses the largest. Documents without words are skipped, and long
    documents are never split. Identical texts count as separate documents. Ties are broken by a
    seeded hash of doc_id.
    """
    docs = deduplicate_documents(docs)
    word_count = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long")
    doc_sizes = store(
        docs.select("doc_id", "source", _source_key(), word_count.alias("size")),
        "sizes",
    )
    valid_weights = weights.where((col("weight") > 0) & (col("weight") < math.inf))
    weights = valid_weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = store(
        sources.join(weights, "key", "left").fillna({"weight": 0.0}), "sources"
    )
    n_sources, total_words = sources.agg(
        count("*"), coalesce(F.sum("source_size"), lit(0))
    ).first()

    if n_sources > settings.n_trees * settings.max_tree_sources:
        raise ValueError(
            f"{n_sources} sources need a larger n_trees or max_tree_sources"
        )

    budget = total_words * settings.share
    sources = sources.withColumn(
        "target", _source_target_size(sources, budget, settings.max_epochs)
    )
    targets = lookup(doc_sizes, sources, ["key"], "inner")
    n_blocks = ceil(col("source_size") / settings.block_words)
    block = pmod(xxhash64("doc_id", lit(settings.seed)), greatest(n_blocks, lit(1)))
    doc_blocks = targets.where((col("size") > 0) & (col("target") > 0)).withColumn(
        "block", block
    )

    max_draws = settings.max_epochs * (total_words // settings.block_words + n_sources)
    draws = store(_build_draws(doc_blocks, settings.seed, max_draws), "draws")
    target_n_shards = max(settings.min_shards, math.ceil(budget / settings.shard_words))
    shards = _assign_shards(
        draws,
        max(1, min(target_n_shards, draws.count())),
        settings.n_trees,
        settings.seed,
    )
    return Mix(
        docs,
        targets.select("doc_id", "source", "size", "source_size", "target"),
        store(
            _place_documents(doc_blocks, draws.join(shards, "draw"), settings.seed),
            "placements",
        ),
    )


def mixed_documents(mix: Mix) -> DataFrame:
    """Return a row per sample with `epoch`, `shard` and `position`, partitioned for writing."""
    placement_col = temp_column_name()
    placements = mix.placements.select(
        "doc_id", struct("epoch", "shard", "position").alias(placement_col)
    )
    sampled_docs = with_fields(
        mix.docs.join(placements, "doc_id"), col(placement_col)
    ).drop(placement_col)
    return sampled_docs.repartition("shard").sortWithinPartitions("shard", "position")


def _source_key() -> Column:
    """Encode the source as a non-null string join key, so equi-joins also match null sources."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "key"
    )


def _source_target_size(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Allocate the budget by weighted water-filling, redistributing excess to uncapped sources."""
    capacity = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = capacity <= weight * level
        sums = F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight))
        capped_words, uncapped_weight = sources.agg(*sums).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return least(capacity, weight * level)
        level = next_level


def _build_draws(doc_blocks: DataFrame, seed: int, max_draws: int) -> DataFrame:
    """Sample each source's blocks, indexed by `draw`, with its remaining word budget as `room`."""
    n_epochs = ceil(col("target") / col("source_size")).cast("int")
    epoch_blocks = (
        doc_blocks.groupBy("key", "block", "source_size", "target")
        .agg(F.sum("size").alias("words"))
        .withColumn("epoch", explode(integers(0, n_epochs)))
        .withColumn("turn", xxhash64("key", "block", "epoch", lit(seed)))
    )
    sort_cols = ["key", "epoch", "turn", "block"]
    epoch_blocks = store(
        with_row_number(epoch_blocks, sort_cols, "before", max_draws, copies="words"),
        "visits",
    )
    source_offsets = store(
        epoch_blocks.groupBy("key").agg(F.min("before").alias("origin")), "origins"
    )
    sampled_blocks = (
        lookup(epoch_blocks, source_offsets, ["key"], "inner")
        .withColumn("room", col("target") - (col("before") - col("origin")))
        .where(col("room") > 0)
        .select("key", "block", "epoch", "before", "room")
    )
    return with_row_number(sampled_blocks, ["before"], "draw", max_draws).drop("before")


def _assign_shards(
    draws: DataFrame, n_shards: int, n_trees: int, seed: int
) -> DataFrame:
    """Return (draw, shard) by descending the splitting tree, `LEVELS_PER_TASK` levels at a time."""
    tree = pmod(xxhash64("key"), lit(n_trees))
    nodes = (
        draws.groupBy("key")
        .agg(
            struct(F.min("draw").alias("first"), count("*").alias("count")).alias(
                "quota"
            )
        )
        .groupBy(tree.alias("tree"))
        .agg(sort_array(collect_list("quota")).alias("quotas"))
        .select(
            "tree",
            lit(0).alias("low"),
            lit(n_shards).alias("high"),
            col("quotas.first").alias("firsts"),
            col("quotas.count").alias("counts"),
        )
    )
    descend = partial(descend_rows, levels=LEVELS_PER_TASK, seed=seed)
    schema = "tree long, low int, high int, firsts array<long>, counts array<long>"
    n_partitions = draws.sparkSession.sparkContext.defaultParallelism
    for _ in range(0, (n_shards - 1).bit_length(), LEVELS_PER_TASK):
        nodes = nodes.mapInArrow(descend, schema).repartition(
            n_partitions, "tree", "low"
        )
    leaves = nodes.select(
        col("low").alias("shard"), inline(arrays_zip("firsts", "counts"))
    )
    draw_range = integers(col("firsts"), col("firsts") + col("counts"))
    return leaves.select(explode(draw_range).alias("draw"), "shard")


def _place_documents(
    doc_blocks: DataFrame, shard_assignments: DataFrame, seed: int
) -> DataFrame:
    """Expand blocks to documents, cut each source off nearest its target, and shuffle per shard."""
    block_window = Window.partitionBy("key", "block").orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id"
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("doc_id", "epoch", lit(seed)), "doc_id", "epoch"
    )
    midpoint = exclusive_running_sum("size", block_window) + col("size") / 2
    return (
        doc_blocks.select("doc_id", "key", "block", midpoint.alias("midpoint"))
        .join(shard_assignments, ["key", "block"])
        .where(col("midpoint") <= col("room"))
        .select(
            "doc_id",
            "epoch",
            "shard",
            (row_number().over(shard_window) - 1).alias("position"),
        )
    )
