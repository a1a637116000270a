from types import SimpleNamespace

import pytest

from logtally.session import (
    CHECKPOINT_DIR_KEY,
    alongside,
    materialize,
    get_shared_dir,
    with_session_config,
)
from tests.support import collect_sorted


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(2))
    assert collect_sorted(materialized_df) == [(0,), (1,)]
    assert {
        spark.conf.get(CHECKPOINT_DIR_KEY) in file
        for file in materialized_df.inputFiles()
    } == {True}


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_background_task_exception_propagates(spark):
    with pytest.raises(ZeroDivisionError), alongside(spark, lambda: 1 / 0):
        pass


def test_session_config_overrides_are_isolated(strained_spark):
    partitions_key = "spark.sql.shuffle.partitions"
    timezone_key = "spark.sql.session.timeZone"
    df = with_session_config(strained_spark.range(2), {partitions_key: "3"})
    assert (
        df.sparkSession.conf.get(partitions_key),
        strained_spark.conf.get(partitions_key),
    ) == ("3", "8")
    assert df.sparkSession.conf.get(timezone_key) == strained_spark.conf.get(
        timezone_key
    )
    assert collect_sorted(df) == [(0,), (1,)]
