from unittest.mock import Mock

import pytest

from linkcast.parallelism import run_concurrently, task_count
from linkcast.workspace import new_folder, shared_folder


def make_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_new_folder_returns_unique_path_under_checkpoint_dir():
    spark = make_session("yarn", "hdfs:///shared/")
    assert new_folder(spark, "job").startswith("hdfs:///shared/job-")
    assert new_folder(spark, "job") != new_folder(spark, "job")
    spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_session(master))


def test_local_mode_defaults_to_temp_checkpoint_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = make_session("local[4]")
    shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(
        str(*tmp_path.iterdir())
    )


def test_model_stages_get_at_least_one_task_per_core(spark, configure):
    configure("spark.sql.shuffle.partitions", 1)
    assert task_count(spark) == spark.sparkContext.defaultParallelism
    configure("spark.sql.shuffle.partitions", 5000)
    assert task_count(spark) == 5000


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
