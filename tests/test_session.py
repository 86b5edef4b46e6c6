"""Intermediate data is written to the session's checkpoint directory, never to node-local storage on a cluster."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from skyledger.session import CHECKPOINT_DIR, STATE_STORE, shared_folder, state_on_disk


def session(master, conf):
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", {CHECKPOINT_DIR: "hdfs:///shared"})
    assert shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert Path(shared_folder(session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(session("yarn", {}))


def test_state_on_disk_uses_rocksdb_unless_provider_is_configured(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.unset(STATE_STORE)
    with state_on_disk(isolated_session):
        assert "RocksDB" in isolated_session.conf.get(STATE_STORE)
    assert isolated_session.conf.get(STATE_STORE, None) is None

    isolated_session.conf.set(STATE_STORE, "another.Store")
    with state_on_disk(isolated_session):
        assert isolated_session.conf.get(STATE_STORE) == "another.Store"
    assert isolated_session.conf.get(STATE_STORE) == "another.Store"
