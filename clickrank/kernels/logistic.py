"""Per-partition sums of the logistic loss, gradient and Hessian."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

EXAMPLES_PER_PACK = 1024


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise examples to Arrow IPC bytes, one row per chunk with total `imps` and `clicks`."""
    for batch in batches:
        for start in range(0, len(batch), EXAMPLES_PER_PACK):
            chunk, sink = batch.slice(start, EXAMPLES_PER_PACK), pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, chunk.schema) as writer:
                writer.write_batch(chunk)
            totals = {name: [chunk[name].sum().as_py()] for name in ("imps", "clicks")}
            yield pa.record_batch(
                {"examples": [sink.getvalue().to_pybytes()], **totals}
            )


def unpack_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialise the output of `packed` into batches of examples."""
    for batch in batches:
        for payload in batch["examples"]:
            yield from pa.ipc.open_stream(payload.as_buffer())


def partial_derivatives(
    batches: Iterable[pa.RecordBatch],
    numeric_cols: list[str],
    indicator_cols: list[str],
    weights: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Evaluate one model per row of `weights`, and emit the partial sums as (cell, value) rows.

    The features are the intercept, `numeric_cols`, and one-hot features whose indices are stored
    in `indicator_cols`. Each input row aggregates `imps` sends, of which `clicks` were clicked.
    Each model's cells hold its loss, gradient and flattened Hessian, in that order.
    """
    num_models, width = weights.shape
    sums = np.zeros((num_models, 1 + width + width * width))
    for batch in batches:
        features = _design_matrix(batch, numeric_cols, indicator_cols, width)
        imps = batch["imps"].to_numpy()
        clicks = batch["clicks"].to_numpy()
        for model_sums, logit in zip(sums, weights @ features):
            softplus = np.logaddexp(0, logit)
            prob = np.exp(logit - softplus)
            scaled = features * np.sqrt(imps * prob * np.exp(-softplus))
            model_sums[0] += imps @ softplus - clicks @ logit
            model_sums[1 : 1 + width] += features @ (imps * prob - clicks)
            model_sums[1 + width :] += (scaled @ scaled.T).ravel()
    yield pa.record_batch(
        {"cell": np.arange(sums.size, dtype=np.int32), "value": sums.ravel()}
    )


def _design_matrix(
    batch: pa.RecordBatch,
    numeric_cols: list[str],
    indicator_cols: list[str],
    width: int,
) -> np.ndarray:
    """Build a (features, examples) matrix. Null indicators map to an extra row that is dropped."""
    features = np.zeros((width + 1, batch.num_rows))
    features[0] = 1
    for row, name in enumerate(numeric_cols, start=1):
        features[row] = batch[name].to_numpy()
    for name in indicator_cols:
        features[batch[name].fill_null(width).to_numpy(), np.arange(batch.num_rows)] = 1
    return features[:width]
