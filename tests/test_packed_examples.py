"""Check that classifier training passes read packed batches instead of one row per example."""

import numpy as np
import pyarrow as pa

from clickrank.kernels import logistic
from clickrank.operators import classifier
from clickrank.plans.training import Holdout, train
from tests.comparison import rows_of


def test_packing_round_trip_preserves_examples_and_nulls():
    ids = np.arange(2500)
    labels = pa.array(ids, mask=ids % 7 == 0)
    examples = pa.table(
        {"imps": ids % 5, "clicks": ids % 2, "x": ids / 3, "label": labels}
    )
    packed_batches = list(logistic.packed(examples.to_batches(1500)))
    assert pa.Table.from_batches(logistic.unpack_examples(packed_batches)) == examples


def test_each_training_pass_reads_all_sends_from_few_packed_rows(odd, monkeypatch):
    pass_counts = []
    original = classifier._summed_derivatives

    def spy_summed_derivatives(encoded_df, weights):
        pass_counts.extend(rows_of(encoded_df.selectExpr("count(*)", "sum(imps)")))
        return original(encoded_df, weights)

    monkeypatch.setattr(classifier, "_summed_derivatives", spy_summed_derivatives)
    holdout = Holdout.of(odd.log())
    assert train(holdout) and pass_counts
    parallelism = odd.spark.sparkContext.defaultParallelism
    assert all(
        n_rows <= parallelism and n_sends == len(holdout.splits.positions["p2"])
        for n_rows, n_sends in pass_counts
    )
