"""Score users against the full catalog without materializing a user-item cross join.

Each user stays a single row. A task multiplies its users by the item matrices and immediately
reduces the product to a top-k or to totals; specific pairs are scored without computing the full
product. The item matrices are broadcast to avoid shuffling users. If they exceed
`Limit.DENSE_CELLS`, they stay on the executors as `ItemBlocks`, and each user shard's task streams
through the blocks while accumulating its results.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, arrow_udf, col, collect_set, struct

from clickrank.config import Limit
from clickrank.functions.scores import total
from clickrank.kernels import blocks, scoring
from clickrank.kernels.blocks import (
    BlockReader,
    ListKernel,
    Merge,
    Reduction,
    RowKernel,
)
from clickrank.kernels.scoring import Block, build_block, factor_matrix
from clickrank.operators.encoding import Catalog
from clickrank.operators.factors import Factors
from clickrank.operators.item_blocks import ItemBlocks, store_users
from clickrank.operators.ordering import rank_within_group
from clickrank.schemas import PAIR_KEYS
from clickrank.session import run_concurrently

SCORE_SCHEMA = ", ".join(f"{name} double" for name in scoring.SCORE_FIELDS)
TRAITS_TYPE = "array<struct<code: int, value: double>>"
USER_COLUMNS = ("clicked", "traits")


def trait_sql(code: str | int, value: str | int) -> str:
    """Build the SQL for one `traits` entry. Scoring multiplies user and item entries by `code`."""
    return f"struct({code} AS code, double({value}) AS value)"


@dataclass(frozen=True)
class _ListKernelSpec:
    """A list kernel, its cross-block merge function, entry schema and input `targets` fields."""

    kernel: ListKernel
    merge: Merge
    entry: str
    target_fields: Sequence[str] = ()

    def inputs(self) -> list[Column | str]:
        fields = [f"targets.{name}" for name in self.target_fields]
        return [
            *USER_COLUMNS,
            *([arrays_zip(*fields).alias("targets")] if fields else []),
        ]

    def against(self, broadcast_block: Broadcast) -> Column:
        kernel = self.kernel

        @arrow_udf(f"array<struct<{self.entry}>>")
        def score_users(rows: pa.Array) -> pa.Array:
            return kernel(
                Block(*broadcast_block.value), pa.RecordBatch.from_struct_array(rows)
            )

        # Mark the UDF nondeterministic so the optimizer won't duplicate it in downstream filters.
        return score_users.asNondeterministic()(struct(*self.inputs()))


_SCORES_AT_SPEC = _ListKernelSpec(
    scoring.scores_at, blocks.all_of, f"target int, {SCORE_SCHEMA}", ["slot"]
)


def _top_items_spec(k: int) -> _ListKernelSpec:
    kernel = partial(scoring.top_items, k=k)
    merge = partial(blocks.best_of, k=k)
    return _ListKernelSpec(kernel, merge, f"item_id string, {SCORE_SCHEMA}")


@dataclass(frozen=True)
class ScoreGrid:
    """Scorer for `dot(user traits, item traits) + cf_weight * cf_score + svd_weight * svd_score`.

    Attributes:
        catalog: The items to score.
        describe_users: Adds `clicked` (see `ClickMatrix`) and optionally `traits` to rows with a
            user_id. Users it drops are not scored. Per-user and per-pair results retain all the
            columns it adds, so callers need not join them again.
        described_items: The catalog's items with their `traits`, if they have any.
        similarity: The triangular matrix from `cosine_similarity`. If None, cf_score is 0.
        factors: The item factors. If None, svd_score is 0.
        shortlist: The slots of the candidate items. If None, the full catalog is scored.

    Rankings exclude items the user has already clicked and break ties by ascending id.
    """

    catalog: Catalog
    describe_users: Callable[[DataFrame], DataFrame]
    described_items: DataFrame | None = None
    similarity: DataFrame | None = None
    factors: Factors | None = None
    cf_weight: float = 1.0
    svd_weight: float = 1.0
    shortlist: Sequence[int] | None = None

    def restricted_to(self, slots: Sequence[int]) -> "ScoreGrid":
        return replace(self, shortlist=slots)

    def top_items(self, users: DataFrame, k: int) -> DataFrame:
        """Add `ranked`: up to `k` (item_id, score, cf_score, svd_score), by descending score."""
        return self._with_entries(users, _top_items_spec(k)).withColumnRenamed(
            "entries", "ranked"
        )

    def scores_at(self, pairs: DataFrame) -> DataFrame:
        """Deduplicate `pairs` and add `score`, `cf_score` and `svd_score`.

        Columns other than user_id and item_id must be constant within a pair.
        """
        users = self._with_entries(self._with_targets(pairs), _SCORES_AT_SPEC)
        return self._by_target(users).drop("slot")

    def scores_with_top_items(self, pairs: DataFrame, k: int) -> DataFrame:
        """Compute `scores_at` and `top_items` with a single lookup of each user in `pairs`.

        Returns user_id, `ranked` and `pairs`, an array of each pair's other columns and `score`.
        """
        targets = self._with_targets(pairs.withColumn("own_id", col("item_id")))
        fields = [
            "own_id AS item_id",
            *[f"{name} AS {name}" for name in pairs.drop(*PAIR_KEYS).columns],
        ]
        pair_sql = ", ".join(
            [*[f"targets[e.target].{field}" for field in fields], "e.score AS score"]
        )
        users = self._with_entries(targets, _SCORES_AT_SPEC).selectExpr(
            "user_id",
            *USER_COLUMNS,
            f"transform(entries, e -> struct({pair_sql})) AS pairs",
        )
        return self._called(users, _top_items_spec(k)).selectExpr(
            "user_id", "entries ranked", "pairs"
        )

    def side_by_side(
        self, other_grids: Sequence["ScoreGrid"], pairs: DataFrame, k: int
    ) -> DataFrame:
        """Compute `scores_with_top_items` for this grid (index 0) and `other_grids` in one lookup.

        The other grids contribute only their item traits and weights, so user features and click
        products are computed once. The grid must be broadcastable and have no shortlist. Returns
        user_id, `pairs` and, for each grid n, `scores_n` (pair scores) and `items_n` (top `k` ids).
        """
        grids = [
            self,
            *[replace(grid, similarity=None, factors=None) for grid in other_grids],
        ]
        broadcasts = [grid._only_block for grid in grids]
        kernel = partial(scoring.side_by_side, k=k)
        fields = map(
            "scores_{0} array<double>, items_{0} array<string>".format,
            range(len(grids)),
        )

        @arrow_udf(", ".join(fields))
        def score_users(rows: pa.Array) -> pa.Array:
            grid_blocks = [Block(*broadcast.value) for broadcast in broadcasts]
            return kernel(grid_blocks, pa.RecordBatch.from_struct_array(rows))

        users = self._described(self._with_targets(pairs, "item_id"))
        results = score_users.asNondeterministic()(struct(*_SCORES_AT_SPEC.inputs()))
        scored = users.withColumn("results", results)
        return scored.selectExpr("user_id", "targets AS pairs", "results.*")

    def ranks_at(self, pairs: DataFrame) -> DataFrame:
        """Return distinct pairs with their `rank` in the user's full ranking (null if clicked)."""
        pairs = pairs.select(*PAIR_KEYS)
        target_fields = ["slot"]
        if not self.fits_broadcast:
            pairs = self.scores_at(pairs).select(*PAIR_KEYS, "score")
            target_fields = ["slot", "score"]
        spec = _ListKernelSpec(
            scoring.items_ahead,
            blocks.ahead_in_both,
            "target int, ahead long",
            target_fields,
        )
        counts = self._by_target(self._with_entries(self._with_targets(pairs), spec))
        rank_sql = (
            "int(if(array_contains(clicked.slot, slot), NULL, 1 + ahead)) AS rank"
        )
        return counts.selectExpr(*PAIR_KEYS, rank_sql)

    def top_users(self, users: DataFrame, k: int) -> DataFrame:
        """Return item_id, user_id, `score` and `rank` for the top `k` users of each item."""
        return self._per_item(
            users,
            partial(scoring.top_users, k=k),
            "item_id string, user_id string, score double",
            lambda candidates: rank_within_group(
                candidates, "item_id", "score", "user_id", k
            ),
        )

    def item_totals(self, users: DataFrame) -> DataFrame:
        """Aggregate `candidates`, `prob_sum` and `max_prob` per item, treating scores as logits."""
        agg_exprs = (
            total("candidates"),
            total("prob_sum"),
            F.max("max_prob").alias("max_prob"),
        )
        return self._per_item(
            users,
            scoring.item_totals,
            "item_id string, candidates long, prob_sum double, max_prob double",
            lambda partial_totals: partial_totals.groupBy("item_id").agg(*agg_exprs),
        )

    @cached_property
    def fits_broadcast(self) -> bool:
        """Whether the largest matrix in use (one column per candidate) fits `Limit.DENSE_CELLS`."""
        n_candidates = (
            self.catalog.size if self.shortlist is None else len(self.shortlist)
        )
        factors_only = self.similarity is None and self.described_items is None
        n_rows = scoring.USERS_PER_STEP if factors_only else self.catalog.size
        return n_rows * n_candidates <= Limit.DENSE_CELLS.of(self._spark)

    def _described(self, users: DataFrame) -> DataFrame:
        return _with_traits(self.describe_users(users))

    def _with_targets(self, pairs: DataFrame, *id_cols: str) -> DataFrame:
        """Collect each user's distinct pairs, at most one per item, into `targets`."""
        target = struct("slot", *id_cols, *pairs.drop(*PAIR_KEYS).columns)
        per_user = self.catalog.with_slots(pairs).groupBy("user_id")
        return per_user.agg(collect_set(target).alias("targets"))

    def _by_target(self, users: DataFrame) -> DataFrame:
        """Explode to one row per element of `targets`, with its matching `entries` fields."""
        other_cols = users.drop("targets", "entries").columns
        exploded = users.selectExpr("*", "explode(entries) AS entry").selectExpr(
            *other_cols, "targets[entry.target] AS pair", "entry"
        )
        return self.catalog.with_ids(
            exploded.select(*other_cols, "pair.*", "entry.*").drop("target")
        )

    def _with_entries(self, users: DataFrame, spec: _ListKernelSpec) -> DataFrame:
        """Add `entries`, the kernel's output over the full catalog. user_id must be unique."""
        return self._called(self._described(users), spec)

    def _called(self, users: DataFrame, spec: _ListKernelSpec) -> DataFrame:
        """Add `entries` as in `_with_entries`, for users that already have their features."""
        if self.fits_broadcast:
            return users.withColumn("entries", spec.against(self._only_block))
        users = store_users(users)
        reduction = partial(blocks.per_user, kernel=spec.kernel, merge=spec.merge)
        schema = f"user_id string, entries array<struct<{spec.entry}>>"
        entries = self._over_blocks(
            users.select("user_id", *spec.inputs()), reduction, schema
        )
        return users.join(entries.hint("merge"), "user_id")

    def _per_item(
        self,
        users: DataFrame,
        kernel: RowKernel,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Run the kernel on every user batch and item block, then `combine` the partial results."""
        users = self._described(users).select("user_id", *USER_COLUMNS)
        if not self.fits_broadcast:
            reduction = partial(blocks.per_block, kernel=kernel)
            return combine(self._over_blocks(store_users(users), reduction, schema))
        broadcast_block = self._only_block

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                kernel(Block(*broadcast_block.value), batch)
                for batch in batches
                if len(batch)
            )

        return combine(users.mapInArrow(reduce_partition, schema))

    def _over_blocks(
        self, users: DataFrame, reduction: Reduction, schema: str
    ) -> DataFrame:
        n_items = self.catalog.size
        factors = self._factors
        weights = (self.cf_weight, self.svd_weight)

        def score_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader = BlockReader(n_items, factors.value, *weights)
            return reader.reduce(blocks.unpacked(batches), reduction)

        return self._item_blocks.per_shard(
            users, lambda df: df.mapInArrow(score_shard, schema)
        )

    @property
    def _spark(self) -> SparkSession:
        return self.catalog.items.sparkSession

    @cached_property
    def _only_block(self) -> Broadcast:
        item_dfs = self._item_parts()
        tables = run_concurrently(
            self._spark, *[df.toArrow for df in item_dfs.values()]
        )
        block = build_block(
            dict(zip(item_dfs, tables)),
            self.catalog.size,
            self.cf_weight,
            self.svd_weight,
        )
        return self._spark.sparkContext.broadcast(tuple(block))

    @cached_property
    def _item_blocks(self) -> ItemBlocks:
        item_dfs = self._item_parts()
        return ItemBlocks.of(
            item_dfs["items"], item_dfs.get("similarity"), self.catalog.size
        )

    @cached_property
    def _factors(self) -> Broadcast:
        """The full item factor matrix, which every block needs to compute user latent vectors."""
        matrix = None
        if (vectors := self._item_parts().get("factors")) is not None:
            Limit.FACTOR_CELLS.require(
                self._spark, self.catalog.size * len(self.factors.sigma)
            )
            matrix = factor_matrix(vectors.toArrow(), self.catalog.size)
        return self._spark.sparkContext.broadcast(matrix)

    def _item_parts(self) -> dict[str, DataFrame]:
        def build_candidate_filter(slot_col: str) -> str:
            if self.shortlist is None:
                return "true"
            return f"{slot_col} IN ({', '.join(map(str, self.shortlist)) or 'NULL'})"

        items = (
            self.catalog.items if self.described_items is None else self.described_items
        )
        candidates = _with_traits(items).where(build_candidate_filter("slot"))
        item_dfs = {"items": candidates.select("slot", "item_id", "traits")}
        if self.similarity is not None:
            pairs = self.similarity.where(
                f"{build_candidate_filter('slot')} OR {build_candidate_filter('other_slot')}"
            )
            item_dfs["similarity"] = pairs.select("slot", "other_slot", "sim")
        if self.factors is not None and self.factors.sigma:
            item_dfs["factors"] = self.factors.items
        return item_dfs


def _with_traits(df: DataFrame) -> DataFrame:
    return (
        df
        if "traits" in df.columns
        else df.withColumn("traits", array().cast(TRAITS_TYPE))
    )
