import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import get_query_plan


@pytest.fixture(params=["spark", "strained_spark"], ids=["broadcast", "shuffled"])
def any_spark(request):
    """Run each test twice: with broadcast joins enabled and with them disabled."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def assert_native(monkeypatch, capsys):
    """Return a check that a result and its materialised intermediates use only native operators.

    The query plans must have no Python UDF, RDD, Cartesian product or nested loop join nodes.
    """
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    def check_plans(result):
        assert written_dfs
        for df in (*written_dfs, result):
            nodes = re.findall(
                r"^\(\d+\) (.*)$", get_query_plan(df, capsys), re.MULTILINE
            )
            assert not re.search(
                "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", " ".join(nodes)
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return check_plans
