"""Score a batch of users against a block of items and reduce the results within the task.

    score = user traits . item traits + cf_weight * cf_score + svd_weight * svd_score

with `cf_score = clicks @ similarity` and `svd_score = clicks @ factors @ factors.T`.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickrank.kernels.sparse import SparseMatrix, chunk_slices, sparse_rows

# Scores are rounded to nine decimal places for ranking.
RANK_SCALE = 1e9
SCORE_FIELDS = ("score", "cf_score", "svd_score")
USERS_PER_STEP = 48


class Block(NamedTuple):
    """Item-side scoring inputs, with one column per candidate item, ordered by id."""

    item_ids: pa.Array
    slots: np.ndarray
    column_of_slot: np.ndarray
    trait_codes: pa.Array
    traits: np.ndarray
    similarity: np.ndarray | SparseMatrix | None
    factors: np.ndarray | None
    cf_weight: float
    svd_weight: float


class ScoreBatch(NamedTuple):
    """The `SCORE_FIELDS` matrices for a chunk of users, and the indices of their clicked items."""

    span: slice
    fields: dict[str, np.ndarray]
    clicked: tuple[np.ndarray, np.ndarray]

    def rank_keys(self) -> np.ndarray:
        """Return scaled, rounded scores, with already clicked items masked to negative infinity."""
        keys = np.rint(self.fields["score"] * RANK_SCALE)
        keys[self.clicked] = -np.inf
        return keys

    def best_columns(self, k: int) -> np.ndarray:
        """Return the column indices of each user's top `k` unclicked items, padded with -1.

        Ties go to the smallest id because `argmax` returns the first maximum.
        """
        keys = self.rank_keys()
        rows = np.arange(len(keys))
        top_columns = np.empty((len(keys), k), dtype=np.int64)
        for rank in range(k):
            columns = keys.argmax(axis=1)
            top_columns[:, rank] = np.where(keys[rows, columns] > -np.inf, columns, -1)
            keys[rows, columns] = -np.inf
        return top_columns


def build_block(
    tables: dict[str, pa.Table], catalog_size: int, cf_weight: float, svd_weight: float
) -> Block:
    """Build a `Block` from `items` and the optional `similarity` (upper triangle) and `factors`."""
    items = tables["items"].sort_by("slot")
    slots = items["slot"].to_numpy()
    column_of_slot = np.full(catalog_size, -1)
    column_of_slot[slots] = np.arange(len(slots))

    lists = items["traits"].combine_chunks()
    codes = pc.unique(lists.flatten().field("code"))
    item, trait, value = sparse_rows(lists, "code", "value", codes).entries(
        slice(0, len(slots))
    )
    traits = np.zeros((len(codes) + 1, len(slots)))
    traits[trait, item] = value

    similarity = None
    factors = factor_matrix(tables.get("factors"), catalog_size)
    if pairs := tables.get("similarity"):
        first, second, sim = (
            pairs[name].to_numpy() for name in ("slot", "other_slot", "sim")
        )
        similarity = np.zeros((catalog_size, len(slots)))
        for rows, columns in (first, column_of_slot[second]), (
            second,
            column_of_slot[first],
        ):
            in_block = columns >= 0
            similarity[rows[in_block], columns[in_block]] = sim[in_block]

    item_ids = items["item_id"].combine_chunks()
    return Block(
        item_ids,
        slots,
        column_of_slot,
        codes,
        traits,
        similarity,
        factors,
        cf_weight,
        svd_weight,
    )


def factor_matrix(vectors: pa.Table | None, catalog_size: int) -> np.ndarray | None:
    """Convert (slot, factors) rows to a matrix indexed by slot; return None if there are none."""
    if not vectors:
        return None
    loadings = pc.list_flatten(vectors["factors"]).to_numpy().reshape(len(vectors), -1)
    factors = np.zeros((catalog_size, loadings.shape[1]))
    factors[vectors["slot"].to_numpy()] = loadings
    return factors


def score_steps(block: Block, users: pa.RecordBatch) -> Iterator[ScoreBatch]:
    """Score users in small chunks so that the matrices stay in the CPU cache."""
    return (batch for (batch,) in _score_steps_per_block([block], users))


def top_items(block: Block, users: pa.RecordBatch, k: int) -> pa.ListArray:
    """Return each user's top `k` unclicked items with their scores."""
    k = min(k, len(block.slots))
    top_columns = np.zeros((users.num_rows, k), dtype=np.int64)
    fields = {name: np.zeros(top_columns.shape) for name in SCORE_FIELDS}
    for batch in score_steps(block, users):
        top_columns[batch.span] = columns = batch.best_columns(k)
        for name, matrix in batch.fields.items():
            fields[name][batch.span] = np.take_along_axis(matrix, columns, axis=1)
    ids = _id_lists(block, top_columns)
    scores = {name: values[top_columns >= 0] for name, values in fields.items()}
    return _to_struct_lists(ids.offsets.to_numpy(), {"item_id": ids.values, **scores})


def side_by_side(
    blocks: Sequence[Block], users: pa.RecordBatch, k: int
) -> pa.StructArray:
    """Return each user's `targets` scores (`scores_n`) and top item ids (`items_n`) per block n.

    Each block must cover the full catalog. All use the first block's similarities and factors.
    """
    top_k = np.zeros(
        (len(blocks), users.num_rows, min(k, len(blocks[0].slots))), dtype=np.int64
    )
    for batches in _score_steps_per_block(blocks, users):
        top_k[:, batches[0].span] = [
            batch.best_columns(top_k.shape[2]) for batch in batches
        ]
    shared = scores_at(blocks[0], users)
    score, cf_score, svd_score = (
        shared.values.field(name).to_numpy() for name in SCORE_FIELDS
    )
    results = {}
    for n, block in enumerate(blocks):
        if n:
            trait_scores = scores_at(
                block._replace(similarity=None, factors=None), users
            )
            collaborative = block.cf_weight * cf_score + block.svd_weight * svd_score
            score = trait_scores.values.field("score").to_numpy() + collaborative
        results[f"scores_{n}"] = pa.ListArray.from_arrays(shared.offsets, score)
        results[f"items_{n}"] = _id_lists(block, top_k[n])
    return pa.StructArray.from_arrays(list(results.values()), names=list(results))


def top_users(block: Block, users: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Return, per item, a small superset of the batch's top `k` users who have not clicked it.

    Users are processed in id order, so a later user must strictly exceed the current k-th score.
    """
    users = users.sort_by("user_id")
    top_k = np.full((k, len(block.slots)), -np.inf)
    candidates = []
    for batch in score_steps(block, users):
        keys = batch.rank_keys()
        scores = batch.fields["score"]
        rows, columns = indices = np.nonzero(keys > top_k[0])
        candidates.append(
            (rows + batch.span.start, columns, keys[indices], scores[indices])
        )
        changed = np.unique(columns)
        top_k[:, changed] = np.sort(
            np.vstack([top_k[:, changed], keys[:, changed]]), axis=0
        )[-k:]
    rows, columns, keys, scores = map(np.concatenate, zip(*candidates))
    meets_threshold = keys >= top_k[0, columns]
    return pa.record_batch(
        {
            "item_id": block.item_ids.take(columns[meets_threshold]),
            "user_id": users["user_id"].take(rows[meets_threshold]),
            "score": scores[meets_threshold],
        }
    )


def item_totals(block: Block, users: pa.RecordBatch) -> pa.RecordBatch:
    """Count each item's non-clicking users and compute the sum and max of their sigmoid scores."""
    candidates = np.full(len(block.slots), users.num_rows)
    sums, maxima = np.zeros((2, len(block.slots)))
    for batch in score_steps(block, users):
        with np.errstate(over="ignore"):
            prob = 1 / (1 + np.exp(-batch.fields["score"]))
        prob[batch.clicked] = 0
        candidates -= np.bincount(batch.clicked[1], minlength=len(candidates))
        sums += prob.sum(axis=0)
        maxima = np.maximum(maxima, prob.max(axis=0))
    return pa.record_batch(
        {
            "item_id": block.item_ids,
            "candidates": candidates,
            "prob_sum": sums,
            "max_prob": maxima,
        }
    )


def scores_at(block: Block, users: pa.RecordBatch) -> pa.ListArray:
    """Score only the items in each user's `targets` that belong to the block."""
    clicks = sparse_rows(users["clicked"], "slot", "n")
    targets = sparse_rows(users["targets"], "slot")
    traits = sparse_rows(users["traits"], "code", "value", block.trait_codes)
    rows, slots, _ = targets.entries(slice(0, users.num_rows))
    in_block = block.column_of_slot[slots] >= 0
    rows, slots = rows[in_block], slots[in_block]
    columns = block.column_of_slot[slots]
    offsets = np.searchsorted(rows, np.arange(len(users) + 1))
    cf_score, svd_score = np.zeros((2, len(rows)))
    if block.similarity is not None:
        cf_score = clicks.cells_of_product(block.similarity, rows, columns)
    if block.factors is not None:
        for span in chunk_slices(users.num_rows, USERS_PER_STEP):
            clicked_slots, counts = clicks.compact(span)
            target_span = slice(offsets[span.start], offsets[span.stop])
            user_factors = (counts @ block.factors[clicked_slots])[
                rows[target_span] - span.start
            ]
            svd_score[target_span] = (
                user_factors * block.factors[slots[target_span]]
            ).sum(axis=1)
    score = traits.cells_of_product(block.traits, rows, columns)
    score += block.cf_weight * cf_score + block.svd_weight * svd_score
    scores = dict(zip(SCORE_FIELDS, (score, cf_score, svd_score)))
    return _to_struct_lists(offsets, {"target": targets.places()[in_block], **scores})


def items_ahead(block: Block, users: pa.RecordBatch) -> pa.ListArray:
    """Count the unclicked items in the block that outrank each of a user's `targets`.

    Targets that may be outside the block must include a precomputed `score`.
    """
    has_scores = users["targets"].type.value_type.get_field_index("score") >= 0
    targets = sparse_rows(users["targets"], "slot", "score" if has_scores else None)
    counts = []
    for batch in score_steps(block, users):
        keys = batch.rank_keys()
        rows, slots, scores = targets.entries(batch.span)
        if not has_scores:
            scores = batch.fields["score"][rows, block.column_of_slot[slots]]
        for chunk in chunk_slices(len(rows), USERS_PER_STEP):
            item_keys = keys[rows[chunk]]
            target_keys = np.rint(scores[chunk, None] * RANK_SCALE)
            outranks = (item_keys > target_keys) | (
                (item_keys == target_keys) & (block.slots < slots[chunk, None])
            )
            counts.append((outranks & (block.slots != slots[chunk, None])).sum(axis=1))
    return _to_struct_lists(
        targets.starts, {"target": targets.places(), "ahead": np.concatenate(counts)}
    )


def _score_steps_per_block(
    blocks: Sequence[Block], users: pa.RecordBatch
) -> Iterator[list[ScoreBatch]]:
    """Score user chunks against blocks of the same items, using block 0's collaborative scores."""
    first = blocks[0]
    clicks = sparse_rows(users["clicked"], "slot", "n")
    traits = [
        sparse_rows(users["traits"], "code", "value", b.trait_codes) for b in blocks
    ]
    loadings = None if first.factors is None else first.factors[first.slots].T.copy()
    for span in chunk_slices(users.num_rows, USERS_PER_STEP):
        cf_score = svd_score = np.broadcast_to(
            0.0, (span.stop - span.start, len(first.slots))
        )
        if isinstance(first.similarity, np.ndarray):
            cf_score = clicks.times_dense(span, first.similarity)
        elif first.similarity is not None:
            cf_score = clicks.times(span, first.similarity)
        if loadings is not None:
            slots, counts = clicks.compact(span)
            svd_score = counts @ first.factors[slots] @ loadings
        rows, clicked_slots, _ = clicks.entries(span)
        columns = first.column_of_slot[clicked_slots]
        clicked = (rows[columns >= 0], columns[columns >= 0])
        batches = []
        for block, user_traits in zip(blocks, traits):
            trait_indices, values = user_traits.compact(span)
            score = values @ block.traits[trait_indices]
            if first.similarity is not None:
                score += block.cf_weight * cf_score
            if loadings is not None and block.svd_weight:
                score += block.svd_weight * svd_score
            batches.append(
                ScoreBatch(
                    span, dict(zip(SCORE_FIELDS, (score, cf_score, svd_score))), clicked
                )
            )
        yield batches


def _id_lists(block: Block, columns: np.ndarray) -> pa.ListArray:
    """Map each row of column indices to a list of item ids, skipping the -1 padding."""
    is_valid = columns >= 0
    offsets = np.concatenate([[0], is_valid.sum(axis=1).cumsum()])
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), block.item_ids.take(columns[is_valid])
    )


def _to_struct_lists(
    offsets: np.ndarray, fields: dict[str, np.ndarray | pa.Array]
) -> pa.ListArray:
    entries = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
