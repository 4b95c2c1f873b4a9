"""Tests for boosting passes: aggregation, task counts and the size of collected results."""

import pickle

import numpy as np
import pytest
from pyspark import RDD, SparkContext

from holdfast import runtime
from holdfast.uplift import forests


def test_cluster_fit_parallelism_scales_with_rows_to_full_task_waves(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "_is_single_machine", lambda _: False)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 6)
    row_counts = (10, 200_000, 3_000_000, 30_000_000)
    assert [
        runtime.get_fit_parallelism(spark, num_rows) for num_rows in row_counts
    ] == [2, 4, 6, 12]


# Large enough for one model's splits, leaf values and covers, but not for its gradient sums.
MODEL_BYTES = 20_000


@pytest.fixture
def collected(monkeypatch) -> list[int]:
    """Record the pickled size in bytes of each ``RDD.collect`` result."""
    sizes, original_collect = [], RDD.collect

    def collect_and_record_size(rdd: RDD) -> list:
        result = original_collect(rdd)
        sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    return sizes
