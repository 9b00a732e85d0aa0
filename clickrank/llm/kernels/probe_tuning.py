"""Multi-probe LSH tuning: reach a target recall on sample queries at the lowest cost."""

from typing import NamedTuple

import numpy as np

from clickrank.llm.kernels.stable_hashing import HashFamily, ProbePlan, positions

# Sending a probe to its bucket costs about as much as scoring this many candidates.
PROBE_COST = 32
# The highest-norm vectors can match queries at wide angles, so they go unhashed into the open
# bucket. It is capped at this many rows and at this fraction of all vectors.
OPEN_ROWS = 256
OPEN_SHARE = 0.01


class Trial(NamedTuple):
    """Tuning data: sampled queries, their ground-truth neighbours and corpus statistics.

    The neighbours of query `n` are `neighbours[bounds[n]:bounds[n + 1]]`, and `bands` gives each
    neighbour's band. `others` is a sample of all vectors; `band_sizes` counts all vectors by band.
    """

    queries: np.ndarray
    bounds: np.ndarray
    neighbours: np.ndarray
    bands: np.ndarray
    others: np.ndarray
    band_sizes: dict[int, int]

    def plan(self, family: HashFamily, target_recall: float) -> ProbePlan | None:
        """Return the cheapest per-band probe plan for the target recall, or None if unreachable.

        Each band trades neighbours found against cost using a shared Lagrange multiplier, which is
        increased until the target is met. Every band probes the query's own bucket in each table.
        """
        min_band, sizes = self._hashed_bands()
        probes_needed, scan_fractions = self._probe(family)
        band_idx = self.bands - min_band
        probe_counts = np.arange(len(scan_fractions))
        is_hashed = band_idx < len(sizes)
        hits = np.zeros((len(sizes), len(probe_counts) + 1))
        np.add.at(hits, (band_idx[is_hashed], probes_needed[is_hashed]), 1)
        hits = hits[:, :-1].cumsum(axis=1)
        rows_scanned = np.outer(sizes, scan_fractions)
        costs = np.where(
            probe_counts < len(family.origins),
            np.inf,
            rows_scanned + PROBE_COST * probe_counts,
        )
        for multiplier in np.geomspace(1e-3, 2 * costs[:, -1].max(), 500):
            best_idx = np.arange(len(sizes)), np.argmax(
                multiplier * hits - costs, axis=1
            )
            if hits[best_idx].sum() + np.count_nonzero(
                ~is_hashed
            ) >= target_recall * len(probes_needed):
                return ProbePlan(
                    family,
                    min_band,
                    tuple(best_idx[1].tolist()),
                    rows_scanned[best_idx].sum(),
                )
        return None

    def _hashed_bands(self) -> tuple[int, np.ndarray]:
        """Return a band below all sampled neighbours and the hashed band sizes from there up."""
        bands, sizes = np.array(sorted(self.band_sizes.items(), reverse=True)).T
        is_hashed = sizes.cumsum() > min(OPEN_ROWS, OPEN_SHARE * sizes.sum())
        min_band = int(min(self.bands.min(), bands[is_hashed][0])) - 1
        return min_band, np.bincount(
            np.maximum(bands[is_hashed] - min_band, 0), sizes[is_hashed]
        )

    def _probe(self, family: HashFamily) -> tuple[np.ndarray, np.ndarray]:
        """Return probes needed per neighbour and the fraction of a band scanned per probe count."""
        probes = family.probes(self.queries)
        neighbour_keys = family.bucket_keys(self.neighbours)
        sample_keys = family.bucket_keys(self.others)
        probes_needed = []
        hits = np.zeros(probes.shape[1] + 1)
        for query_probes, start, stop in zip(probes, self.bounds, self.bounds[1:]):
            probe_idx = positions(neighbour_keys[start:stop], query_probes)
            probes_needed.append(
                np.where(probe_idx < 0, len(query_probes), probe_idx).min(axis=1) + 1
            )
            hits += np.bincount(
                positions(sample_keys, query_probes).ravel() + 1, minlength=len(hits)
            )
        return np.concatenate(probes_needed), (hits.cumsum() - hits[0]) / (
            len(probes) * len(sample_keys)
        )


def cost_of(plan: ProbePlan) -> float:
    """Estimate the cost per query, in units of candidates scored."""
    return plan.candidates + PROBE_COST * sum(plan.n_probes)
