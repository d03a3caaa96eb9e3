"""Neural networks that tell two classes apart, for tables of any length.

Rows are dealt out at random.  In each pass every task trains the same network on its own rows,
batch by batch, and the mean of their weights starts the next pass.  All rows take part in every
pass, and only weights leave the tasks.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.operators.learners import new_network, train_network, train_until_idle

PART_ROWS = 250_000
SMALL_PART_ROWS = 50_000  # while there are fewer than ``MANY_PARTS``
MANY_PARTS = 24
MOST_PARTS = 1_000  # which bounds the weights that a pass sends back
BLOCK_ROWS = 100_000  # of a part that are in memory together
BATCH_ROWS = 200
STEPS = 250  # of a part in a pass; larger parts have larger batches, and step sizes in proportion

# The functions travel with the job: executors need NumPy and PyArrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _pack(batches):
    """A part's rows as records of labels and features, ``BLOCK_ROWS`` or a little more in each."""
    labels, features, n = [], [], 0

    def record():
        return pa.RecordBatch.from_pydict({"labels": pa.array([np.concatenate(labels).tobytes()], pa.binary()), "features": pa.array([np.concatenate(features).tobytes()], pa.binary())})

    for batch in batches:
        if batch.num_rows:
            labels.append(batch["label"].to_numpy().astype(np.uint8))
            features.append(batch["features"].flatten().to_numpy(zero_copy_only=False).astype(np.float32))
            n += batch.num_rows
        if n >= BLOCK_ROWS:
            yield record()
            labels, features, n = [], [], 0
    if n:
        yield record()


def _flat(network: dict) -> np.ndarray:
    return np.concatenate([w.ravel() for part in ("layers", "mean", "square") for w in network[part]])


def _shaped(flat: np.ndarray, like: dict) -> dict:
    """The reverse of ``_flat``, for a network with the layers of ``like``."""
    sizes = [w.size for w in like["layers"]] * 3
    weights = [w.reshape(old.shape) for w, old in zip(np.split(flat, np.cumsum(sizes)[:-1]), like["layers"] * 3, strict=True)]
    depth = len(like["layers"])
    return {"layers": weights[:depth], "mean": weights[depth : 2 * depth], "square": weights[2 * depth :]}


def _train_part(network: dict, settings: dict, batch_rows: int, seed: int):
    """Train the network on one part's rows: their number and loss, the steps taken and the weights."""

    def train(batches):
        part, rows, loss = TaskContext.get().partitionId(), 0, 0.0
        rng = np.random.default_rng([seed, network["step"], part])
        for batch in batches:
            for labels, features in zip(batch["labels"], batch["features"], strict=True):
                y = np.frombuffer(labels.as_buffer(), np.uint8)
                x = np.frombuffer(features.as_buffer(), np.float32).reshape(len(y), -1)
                loss += train_network(network, x, y, settings, rng, batch_rows, 0.001 * batch_rows / BATCH_ROWS)
                rows += len(y)
        if rows:
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "n": pa.array([rows], pa.int64()), "loss": pa.array([loss], pa.float64()),
                "step": pa.array([network["step"]], pa.int64()), "weights": pa.array([_flat(network).tobytes()], pa.binary())})

    return train


def fit_table_network(rows: DataFrame, hidden: list[int], activation: str = "tanh", solver: str = "adam", passes: int = 300, seed: int = 42) -> dict:
    """A network that gives the chance of label 1, as a model for ``learners.scores``.

    ``rows`` has row_id, label and features.  Parts follow from the ids and the number of rows,
    so a fit depends on the rows and the seed alone.
    """
    n = rows.count()
    first = rows.select("features").first()
    if first is None:
        raise ValueError("there are no rows to fit a network on")
    parts = min(MOST_PARTS, max(1, min(MANY_PARTS, -(-n // SMALL_PART_ROWS)), -(-n // PART_ROWS)))
    dealt = rows.select("row_id", "label", "features").repartition(parts, "row_id").sortWithinPartitions(F.xxhash64(F.lit(seed), "row_id"), "row_id")
    packed = dealt.select("label", "features").mapInArrow(_pack, "labels binary, features binary").persist()

    settings = {"hidden": hidden, "activation": activation, "solver": solver}
    network = new_network(len(first.features), settings, np.random.default_rng(seed))
    network.update(_shaped(_flat(network).astype(np.float32), network))
    batch_rows = max(BATCH_ROWS, n // parts // STEPS)

    def train_once() -> float:
        trained = packed.mapInArrow(_train_part(network, settings, batch_rows, seed), "part int, n long, loss double, step long, weights binary").collect()
        trained.sort(key=lambda r: r.part)
        share = np.array([r.n for r in trained]) / sum(r.n for r in trained)
        mean = sum(s * np.frombuffer(r.weights, np.float32) for s, r in zip(share, trained, strict=True)).astype(np.float32)
        network.update(_shaped(mean, network), step=max(r.step for r in trained))
        return sum(r.loss for r in trained) / sum(r.n for r in trained)

    train_until_idle(train_once, passes)
    packed.unpersist()
    return {"layers": network["layers"], "activation": activation}
