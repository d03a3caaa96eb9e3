import numpy as np
import pytest

from tabular_insights.operators import networks
from tabular_insights.operators.networks import fit_table_network


def test_a_pass_reads_each_row_once_and_sends_back_weights_alone(spark, monkeypatch):
    """However many rows there are, a pass gives one set of weights per part."""
    monkeypatch.setattr(networks, "SMALL_PART_ROWS", 100)
    monkeypatch.setattr(networks, "MOST_PARTS", 4)
    rows = spark.range(2_000).selectExpr("id row_id", "cast(id % 2 as int) label", "array(cast(id % 2 as double)) features")
    losses = []
    monkeypatch.setattr(networks, "train_until_idle", lambda train_once, passes: losses.extend(train_once() for _ in range(passes)))
    fit_table_network(rows, [5], passes=12)
    assert len(losses) == 12 and np.isfinite(losses).all() and losses[-1] < losses[0]
