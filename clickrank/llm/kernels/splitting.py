"""Recursive binary splitting of each source's block quota across the output shards."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Node(NamedTuple):
    """An allocation of `counts[n]` consecutive draws from `firsts[n]` to shards `[low, high)`."""

    tree: int
    low: int
    high: int
    firsts: np.ndarray
    counts: np.ndarray


def hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, size: int
) -> np.ndarray:
    """Sample `size` blocks without replacement and return the number drawn per category.

    Supports counts of any size. Blocks are Bernoulli-sampled, then the surplus or shortfall is
    corrected the same way until the total is exact. Every step treats all blocks alike, so all
    subsets are equally likely.
    """
    sampled = np.zeros_like(counts)
    while shortfall := size - int(sampled.sum()):
        pool = counts - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def descend(node: Node, levels: int, seed: int) -> Iterator[Node]:
    """Yield the non-empty descendants `levels` below `node`, stopping early at leaves.

    The left half of the shards samples its share of the blocks without replacement, and the right
    half gets the rest. This keeps quotas exact while giving each shard the mixture a full shuffle
    would. Each node seeds its own RNG, so any task can process it.
    """
    tree, low, high, starts, counts = node
    if levels == 0 or high - low == 1:
        yield node
        return
    rng = np.random.default_rng([seed, tree, low, high])
    mid = (low + high) // 2
    left_size = (int(counts.sum()) * (mid - low) + int(rng.integers(high - low))) // (
        high - low
    )
    left_counts = hypergeometric(rng, counts, left_size)
    halves = (low, mid, starts, left_counts), (
        mid,
        high,
        starts + left_counts,
        counts - left_counts,
    )
    for child_low, child_high, child_starts, sizes in halves:
        if sizes.any():
            child = Node(
                tree, child_low, child_high, child_starts[sizes > 0], sizes[sizes > 0]
            )
            yield from descend(child, levels - 1, seed)


def descend_rows(
    batches: Iterator[pa.RecordBatch], levels: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Apply `descend` to each node row, yielding one batch of descendants per row."""
    for batch in batches:
        for row in batch.to_pylist():
            node = Node(
                **row | {name: np.array(row[name]) for name in ("firsts", "counts")}
            )
            descendants = [child._asdict() for child in descend(node, levels, seed)]
            yield pa.RecordBatch.from_pylist(descendants, batch.schema)
