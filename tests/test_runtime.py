from __future__ import annotations

import time
from unittest.mock import Mock

import pytest

from quayside.runtime import (
    CHECKPOINT_DIR,
    run_concurrently,
    materialise,
    new_scratch_path,
)


def test_materialise_writes_to_checkpoint_dir(spark):
    df = materialise(spark.range(3))
    assert df.count() == 3
    assert all(spark.conf.get(CHECKPOINT_DIR) in path for path in df.inputFiles())


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_scratch_path(mock_spark, "rows")


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))]
        )
    assert completed
