"""Scratch storage must use the shared checkpoint directory configured on the Spark session."""

from types import SimpleNamespace

import pytest

from tests.support import session_settings
from tickloom.workspace import new_scratch_dir, get_checkpoint_dir


def test_scratch_dirs_use_configured_checkpoint_dir(spark, tmp_path):
    with (
        session_settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ),
        session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}),
    ):
        assert new_scratch_dir(spark, "trial").startswith(f"file:{tmp_path}/trial-")


def test_cluster_does_not_fall_back_to_local_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
