"""Operators on the offset store's tree, represented as a node table (`node_path`, `node_data`).

`/offsets/TOPIC/PARTITION` holds the next offset to read. Real stores also accumulate unexpected
nodes and unparseable data, so every function here leaves unrecognized content unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    substring_index,
    when,
)

from logtally.functions.offsets import (
    INITIAL_DATA,
    ROOT_PATH,
    parent_path,
    parse_offset,
    parse_partition_name,
    partition_path,
    topic_path,
)
from logtally.keys import PARTITION_KEY
from logtally.operators.offset_sets import block_index
from logtally.operators.spreading import Lookup

_TOPIC_PATH_PATTERN = rf"\A{ROOT_PATH}/[^/]+\z"
_TOPIC_CHILD_PATTERN = rf"\A{ROOT_PATH}/([^/]+)/([^/]+)\z"


def _partition_node_path() -> Column:
    return partition_path(col("topic"), col("partition_no"))


def list_offsets(nodes: DataFrame) -> DataFrame:
    """Parse the children of topic nodes, marking those with a numeric name and data as `usable`."""
    parsed = nodes.filter(col("node_path").rlike(_TOPIC_CHILD_PATTERN)).select(
        "node_path",
        regexp_extract("node_path", _TOPIC_CHILD_PATTERN, 1).alias("topic"),
        parse_partition_name(
            regexp_extract("node_path", _TOPIC_CHILD_PATTERN, 2)
        ).alias("partition_no"),
        parse_offset(col("node_data")).alias("next_offset"),
    )
    is_usable = col("partition_no").isNotNull() & col("next_offset").isNotNull()
    return parsed.withColumn("usable", is_usable)


def audit_tree(nodes: DataFrame) -> DataFrame:
    """Return every node with its `kind`, parent path, `children` count and `orphaned` flag.

    The kinds are `root`, `topic`, `partition` and `stray` (any path a consumer would not write). A
    node is orphaned if its parent is missing, which can happen in a dump taken during a deletion.
    """
    path = col("node_path")
    child_name = regexp_extract(path, _TOPIC_CHILD_PATTERN, 2)
    kind = (
        when(path == ROOT_PATH, "root")
        .when(path.rlike(_TOPIC_PATH_PATTERN), "topic")
        .when(parse_partition_name(child_name).isNotNull(), "partition")
        .otherwise("stray")
    )
    classified = nodes.select(
        path, kind.alias("kind"), parent_path(path).alias("parent_path")
    )
    child_counts = classified.groupBy(col("parent_path").alias("node_path")).count()
    missing_parents = child_counts.join(nodes, "node_path", "left_anti").select(
        path.alias("parent_path"), lit(True).alias("orphaned")
    )
    return (
        Lookup(missing_parents, ["parent_path"])
        .join(classified, spread=path, how="left")
        .join(child_counts.withColumnRenamed("count", "children"), "node_path", "left")
        .fillna({"children": 0, "orphaned": False})
        .select(*classified.columns, "children", "orphaned")
    )


def stored_starts(nodes: DataFrame) -> DataFrame:
    """Return the `start_offset` of every partition that has a node, regardless of topic name.

    `origin` is `stored`, or `unreadable` if the data can't be parsed, in which case the offset is 0.
    """
    path_pattern = rf"(?s)\A{ROOT_PATH}/(.*)/([^/]+)\z"
    offset = parse_offset(col("node_data"))
    parsed = nodes.withColumns(
        {
            "topic": regexp_extract("node_path", path_pattern, 1),
            "partition_no": regexp_extract("node_path", path_pattern, 2).try_cast(
                "int"
            ),
        }
    )
    return parsed.filter(col("node_path") == _partition_node_path()).select(
        *PARTITION_KEY,
        coalesce(offset, lit(0)).alias("start_offset"),
        when(offset.isNull(), "unreadable").otherwise("stored").alias("origin"),
    )


def with_start_offsets(
    partitions: DataFrame, nodes: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `stored_starts` to `partitions`; those without a node start at 0 with origin `new`.

    With `how="full"`, partitions that exist only in the store are also included.
    """
    start_offsets = partitions.join(stored_starts(nodes), PARTITION_KEY, how)
    return start_offsets.fillna({"start_offset": 0, "origin": "new"})


class StartOffsetFilter:
    """Filter that keeps messages at or after their partition's `start_offset` (default 0)."""

    def __init__(self, start_offsets: DataFrame) -> None:
        self._starts = Lookup(
            start_offsets.select(*PARTITION_KEY, "start_offset"), PARTITION_KEY
        )

    def __call__(self, log: DataFrame) -> DataFrame:
        offset = col("msg_offset")
        joined = self._starts.join(log, block_index(offset), "left")
        return joined.filter(offset >= coalesce("start_offset", lit(0))).drop(
            "start_offset"
        )


def plan_node_upserts(
    nodes: DataFrame, offsets: DataFrame, overwrite: Column
) -> DataFrame:
    """Return the nodes to upsert in order to store each partition's `next_offset`.

    Missing nodes are created, including ancestors. An existing partition node is updated only if
    `overwrite`, a condition on its `node_data` and the `next_offset`, is true.
    """
    paths = array(_partition_node_path(), topic_path(col("topic")), lit(ROOT_PATH))
    offset = col("next_offset")
    node_data = coalesce(offset.cast("string"), lit(INITIAL_DATA))
    return (
        offsets.select(offset, posexplode(paths).alias("height", "node_path"))
        .select("node_path", when(col("height") == 0, offset).alias("next_offset"))
        .distinct()
        .join(nodes.withColumn("existed", lit(True)), "node_path", "left")
        .filter(col("existed").isNull() | (offset.isNotNull() & overwrite))
        .select("node_path", node_data.alias("node_data"))
    )


def check_offsets(nodes: DataFrame, listing: DataFrame, bounds: DataFrame) -> DataFrame:
    """Validate each usable stored offset against the log's listing and `get_partition_bounds`.

    `corrected_offset` is the nearest valid offset to read from, or null if the partition doesn't
    exist in the log.
    """
    offset = col("next_offset")
    first = col("first_offset")
    end = col("end_offset")
    known_partitions = (
        listing.distinct()
        .join(bounds, PARTITION_KEY, "full")
        .withColumn("known", lit(True))
    )
    status = (
        when(col("known").isNull(), "unknown")
        .when(first.isNull(), "empty")
        .when(offset < first, "before_start")
        .when(offset > end, "past_end")
        .otherwise("ok")
    )
    corrected_offset = when(col("known"), least(greatest(offset, first), end))
    stored_offsets = (
        list_offsets(nodes)
        .filter("usable")
        .join(known_partitions, PARTITION_KEY, "left")
    )
    return stored_offsets.select(
        *PARTITION_KEY,
        offset,
        status.alias("status"),
        corrected_offset.alias("corrected_offset"),
    )


def apply_offset_corrections(nodes: DataFrame, check_results: DataFrame) -> DataFrame:
    """Apply the corrections from `check_offsets` to the tree, leaving other nodes unchanged."""
    invalid_offsets = check_results.filter(~col("status").isin("ok", "empty"))
    changes = invalid_offsets.select(
        _partition_node_path().alias("node_path"),
        col("corrected_offset").cast("string").alias("node_data"),
    )
    unchanged = nodes.join(changes, "node_path", "left_anti")
    return unchanged.unionByName(changes.filter(col("node_data").isNotNull()))


def mark_deleted_topics(nodes: DataFrame, topics: DataFrame) -> DataFrame:
    """Add the `topic` whose subtree each node belongs to, and whether that topic is `deleted`.

    `topics` lists the topics that still exist. A topic with a slash in its name is nested deeper in
    the tree, so the entire subtree under its first path segment is retained.
    """
    topic_segment = nullif(
        regexp_extract("node_path", rf"\A{ROOT_PATH}/([^/]+)", 1), lit("")
    )
    existing_topics = topics.groupBy(
        substring_index("topic", "/", 1).alias("topic")
    ).agg(lit(False).alias("deleted"))
    joined = nodes.withColumn("topic", topic_segment).join(
        existing_topics, "topic", "left"
    )
    is_deleted = coalesce("deleted", col("topic").isNotNull()).alias("deleted")
    return joined.select(*nodes.columns, "topic", is_deleted)


def classify_upsert_outcomes(
    before: DataFrame, after: DataFrame, write_counts: DataFrame
) -> DataFrame:
    """Label each node in the tree `after` an upsert as `created`, `updated` or `kept`.

    `write_counts` holds the number of `writes` for each partition that was written.
    """
    existing_paths = before.select("node_path", lit(True).alias("existed"))
    outcome = (
        when(col("existed").isNull(), "created")
        .when(col("writes") > 0, "updated")
        .otherwise("kept")
    )
    return (
        after.join(existing_paths, "node_path", "left")
        .join(
            write_counts.select(_partition_node_path().alias("node_path"), "writes"),
            "node_path",
            "left",
        )
        .fillna({"writes": 0})
        .select("node_path", "node_data", "writes", outcome.alias("outcome"))
    )
