import os

import pytest

from zonelens.session import checkpoint_root, materialize, temporary_tables


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master, value):
        self.master = master
        self._conf = _Conf(value)

    def getConf(self):
        return self._conf


class _Session:
    """A stand-in exposing only what checkpoint_root reads."""

    def __init__(self, master, value=None):
        self.sparkContext = _Context(master, value)
        self.conf = _Conf(None)


def test_named_folder_is_used():
    assert checkpoint_root(_Session("yarn", "hdfs://nn/ck/")) == "hdfs://nn/ck"


def test_local_session_without_setting_gets_one_folder():
    s = _Session("local[2]")
    first = checkpoint_root(s)
    assert first and checkpoint_root(s) == first


def test_cluster_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("spark://host:7077"))


def test_real_session_folder(spark):
    assert checkpoint_root(spark)


def test_temporary_tables_go_when_the_block_ends(spark):
    with temporary_tables(spark):
        inside = materialize(spark.range(5), "short")
        folder = os.path.dirname(inside.inputFiles()[0].removeprefix("file://"))
        assert inside.count() == 5 and os.path.isdir(folder)
    assert not os.path.exists(folder)
    assert materialize(spark.range(5), "kept").count() == 5
