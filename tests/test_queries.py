"""Compare each built-in query with its reference DuckDB SQL statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from logtally.plans.catalog import all_queries
from logtally.session import materialize
from tests.awkward import write_edge_case_tables
from tests.signatures import SIGNATURES
from tests.support import assert_matches_sql

QUERIES = all_queries()

# These queries have no single correct result or no DuckDB equivalent. Each is tested separately.
WITHOUT_SQL = {
    "approx_append_delay_quantiles",
    "approx_distinct_words",
    "approx_heavy_words",
    "approx_word_frequencies",
    "decode_wire_records",
    "file_themes",
    "sharded_word_totals",
    "topic_family_classifier",
    "topic_volume_forecast",
    "wall_clock_word_count",
    "wire_word_count",
}
WITH_SQL = [name for name in QUERIES if name not in WITHOUT_SQL]
# This query emits rows for every five-second interval, so it needs edge-case tables that don't span decades.
CLOCK_DRIVEN_QUERIES = {"group_consumer_ledger"}


def compare(name: str, spark, data_dir: str) -> int:
    """Validate a query's schema and key uniqueness, and return its row count.

    Also compare the result with the reference SQL, if the query has one.
    """
    result_df = materialize(QUERIES[name](spark, data_dir))
    column_specs = SIGNATURES[name].split(", ")
    assert result_df.dtypes == [
        tuple(spec.lstrip("*").split()) for spec in column_specs
    ]
    key_columns = [
        spec.lstrip("*").split()[0] for spec in column_specs if spec.startswith("*")
    ]
    key_rows = result_df.select(*key_columns).collect()
    assert len(key_rows) == len(set(key_rows))
    if name in WITHOUT_SQL:
        return len(key_rows)
    sql_module = import_module(f"{QUERIES[name].__module__}_sql")
    return assert_matches_sql(
        result_df, getattr(sql_module, f"{name.upper()}_SQL"), data_dir
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, strained_spark, small_dir, awkward_dir, empty_dir):
    """Run the selected tests' comparisons concurrently, since a small query leaves most cores idle."""
    inputs_by_test = {
        test_sample_tables: (spark, small_dir),
        test_awkward_tables_in_several_batches_without_broadcasts: (
            strained_spark,
            awkward_dir,
        ),
        test_empty_tables: (spark, empty_dir),
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            item: pool.submit(
                compare, item.callspec.params["name"], *inputs_by_test[item.function]
            )
            for item in request.session.items
            if item.function in inputs_by_test
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def comparison(request, comparisons):
    return comparisons[request.node]


@pytest.mark.parametrize("name", WITH_SQL)
def test_sample_tables(comparison, name):
    comparison.result()


@pytest.mark.parametrize(
    "name", [name for name in WITH_SQL if name not in CLOCK_DRIVEN_QUERIES]
)
def test_awkward_tables_in_several_batches_without_broadcasts(comparison, name):
    assert comparison.result() > 0


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(comparison, name):
    # The global distinct word count and the wall-clock query return rows even for empty input.
    expects_rows = name in ("approx_distinct_words", "wall_clock_word_count")
    assert (comparison.result() > 0) == expects_rows


@pytest.mark.parametrize(
    "name", ["resume_messages", "partition_skew", "direct_word_count"]
)
def test_log_with_more_input_splits_than_cores(spark, awkward_dir, name):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    session.conf.set(
        "spark.sql.files.minPartitionNum", 2 * spark.sparkContext.defaultParallelism
    )
    assert compare(name, session, awkward_dir) > 0


@pytest.mark.parametrize("name", CLOCK_DRIVEN_QUERIES)
def test_one_hour_edge_case_tables_without_broadcasts(strained_spark, tmp_path, name):
    write_edge_case_tables(tmp_path, one_hour=True)
    assert compare(name, strained_spark, str(tmp_path)) > 0
