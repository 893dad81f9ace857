from pathlib import Path
from unittest.mock import Mock

import pytest

from tillbook.session import new_scratch_path, get_shared_dir


def session(master, checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_paths_are_unique_and_under_shared_dir():
    spark = session("yarn", "hdfs://shop/shared/")

    first = new_scratch_path(spark)
    second = new_scratch_path(spark)

    assert first != second
    assert first.startswith("hdfs://shop/shared/tillbook-")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session("yarn", None))


def test_local_session_falls_back_to_temp_dir():
    spark = session("local[2]", None)

    shared_dir = get_shared_dir(spark)

    assert Path(shared_dir).is_dir()
    spark.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)
