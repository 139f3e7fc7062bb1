"""Log history: versions, validity intervals, container growth and redundant entries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadflow.operators.grouping import SORT_KEY, with_sort_key
from quadflow.operators.skew import (
    PRECEDING_FRAME,
    HotGroups,
    running_max,
    running_min,
    running_sum,
    skew_join,
)
from quadflow.operators.state import (
    HASH_COLUMNS,
    get_latest_entries,
    in_member_graphs,
    is_add,
)
from quadflow.schemas import ENTRY_COLUMNS, RESOURCE_QUAD_COLUMNS, QUAD_COLUMNS
from quadflow.sources.scratch import materialize
from quadflow.vocabulary import ADD, DELETE, names

_KEY_COLUMNS = ["resource_key"]
_QUAD_GROUP_COLUMNS = [SORT_KEY, *RESOURCE_QUAD_COLUMNS]
_VERSIONS_PER_CHUNK = 1_000


def build_versions(entries: DataFrame) -> DataFrame:
    """Build each resource's numbered version history, with the time each version was superseded.

    A version is a commit with an entry outside the containment and membership graphs. `adds` and `deletes` count those
    entries, and `member_commits` counts the other commits before the next version.
    """
    is_content = ~in_member_graphs()
    hot_groups = HotGroups.find(entries, *_KEY_COLUMNS)
    dedup_key = F.when(is_content, F.struct("seq", F.xxhash64(*QUAD_COLUMNS)))
    changes = entries.select(
        *_KEY_COLUMNS,
        "commit_ts",
        F.when(is_content, is_add()).alias("added"),
        dedup_key.alias("identity"),
    )
    commits = (
        hot_groups.colocate(changes, _KEY_COLUMNS)
        .distinct()
        .groupBy(*_KEY_COLUMNS, "commit_ts")
        .agg(
            F.count_if("added").alias("adds"),
            F.count_if(~F.col("added")).alias("deletes"),
        )
        .withColumn("is_version", F.col("adds") + F.col("deletes") > 0)
    )
    numbered_commits = hot_groups.running(
        commits,
        _KEY_COLUMNS,
        ["commit_ts"],
        current=running_sum(F.col("is_version").cast("long")),
    )

    # A version commit starts its own version and ends the previous one; other commits belong only to the current one.
    current_version = F.col("current")
    is_version = F.col("is_version")
    affected_version = F.explode(
        F.sequence(current_version - is_version.cast("long"), current_version)
    )
    is_version_start = is_version & (F.col("version_no") == current_version)
    return (
        numbered_commits.withColumn("version_no", affected_version)
        .filter(F.col("version_no") > 0)
        .groupBy(*_KEY_COLUMNS, "version_no")
        .agg(
            F.min("commit_ts").alias("version_ts"),
            F.max(
                F.when(F.col("version_no") < current_version, F.col("commit_ts"))
            ).alias("valid_until"),
            F.max(F.when(is_version_start, F.col("adds"))).alias("adds"),
            F.max(F.when(is_version_start, F.col("deletes"))).alias("deletes"),
            F.count_if(~is_version).alias("member_commits"),
        )
        .select(
            *_KEY_COLUMNS,
            "version_ts",
            "version_no",
            "valid_until",
            "adds",
            "deletes",
            "member_commits",
        )
    )


def compute_validity_intervals(
    entries: DataFrame, order_column: str = "commit_ts"
) -> DataFrame:
    """Compute the maximal validity intervals per resource and quad, from `valid_from` to `valid_to` (null if open).

    Presence is evaluated at the end of each commit, so deleting and re-adding a quad in one commit does not split an
    interval. `order_column` can be any column that orders a resource's commits.
    """
    hot_groups = HotGroups.find(entries, *HASH_COLUMNS)
    last_add = F.max(F.when(is_add(), F.col("seq")))
    last_delete = F.max(F.when(~is_add(), F.col("seq")))
    quad_states = (
        hot_groups.colocate(
            with_sort_key(
                entries.select(*RESOURCE_QUAD_COLUMNS, order_column, "seq", "op"),
                *HASH_COLUMNS,
            ),
            _QUAD_GROUP_COLUMNS,
        )
        .groupBy(*_QUAD_GROUP_COLUMNS, order_column)
        .agg(F.coalesce(last_add > last_delete, last_add.isNotNull()).alias("present"))
    )
    next_deletion = running_min(F.when(~F.col("present"), F.col(order_column)))
    return (
        hot_groups.running(
            quad_states,
            _QUAD_GROUP_COLUMNS,
            [order_column],
            descending=True,
            valid_to=next_deletion,
        )
        .filter("present")
        .groupBy(*_QUAD_GROUP_COLUMNS, "valid_to")
        .agg(F.min(order_column).alias("valid_from"))
        .select(*RESOURCE_QUAD_COLUMNS, "valid_from", "valid_to")
    )


def build_version_contents(entries: DataFrame) -> DataFrame:
    """Return each version's quads outside the member graphs. `is_new` flags those absent from the previous version.

    Validity intervals are computed over version numbers and then exploded, so the cost scales with the output size.
    """
    content_entries = entries.filter(~in_member_graphs())
    hot_groups = HotGroups.find(content_entries, *_KEY_COLUMNS)
    commit_times = hot_groups.colocate(
        content_entries.select(*_KEY_COLUMNS, "commit_ts"), _KEY_COLUMNS
    ).distinct()
    # Number versions backwards from -1 (the latest) so that open intervals end at 0 for every resource.
    version_numbers = materialize(
        hot_groups.running(
            commit_times,
            _KEY_COLUMNS,
            ["commit_ts"],
            descending=True,
            number=running_sum(F.lit(-1)),
        )
    )

    numbered_entries = materialize(
        skew_join(content_entries, version_numbers, *_KEY_COLUMNS, "commit_ts")
    )
    intervals = compute_validity_intervals(numbered_entries, "number").withColumn(
        "last", F.coalesce("valid_to", F.lit(0)) - 1
    )
    chunk_start = F.explode(
        F.sequence("valid_from", "last", F.lit(_VERSIONS_PER_CHUNK).cast("long"))
    )
    chunks = intervals.withColumn("stretch", chunk_start)
    if hot_groups:
        chunks = chunks.repartition(
            entries.sparkSession.sparkContext.defaultParallelism,
            *RESOURCE_QUAD_COLUMNS,
            "stretch",
        )
    version_number = F.explode(
        F.sequence(
            "stretch", F.least("last", F.col("stretch") + (_VERSIONS_PER_CHUNK - 1))
        )
    )
    return (
        HotGroups.find(numbered_entries, *_KEY_COLUMNS, "number")
        .join(chunks.withColumn("number", version_number), version_numbers)
        .select(
            *_KEY_COLUMNS,
            F.col("commit_ts").alias("version_ts"),
            *QUAD_COLUMNS,
            (F.col("number") == F.col("valid_from")).alias("is_new"),
        )
    )


def compute_version_changes(entries: DataFrame) -> DataFrame:
    """Compute each version's net changes outside the member graphs. `op` marks each quad as added or deleted."""
    change_events = F.stack(
        F.lit(2), "valid_from", F.lit(ADD), "valid_to", F.lit(DELETE)
    ).alias("version_ts", "op")
    return (
        compute_validity_intervals(entries.filter(~in_member_graphs()))
        .select(*_KEY_COLUMNS, change_events, *QUAD_COLUMNS)
        .dropna(subset="version_ts")
    )


def find_redundant_entries(entries: DataFrame) -> DataFrame:
    """Find no-op entries: `repeated_add`, `repeated_delete` or `never_added` (a delete with no prior add)."""
    hot_groups = HotGroups.find(entries, *HASH_COLUMNS)
    order_columns = ["commit_ts", "seq", "op"]
    with_previous = hot_groups.running(
        hot_groups.colocate(
            with_sort_key(entries.select(*ENTRY_COLUMNS), *HASH_COLUMNS),
            _QUAD_GROUP_COLUMNS,
        ).distinct(),
        _QUAD_GROUP_COLUMNS,
        order_columns,
        previous=running_max(F.struct(*order_columns), PRECEDING_FRAME),
        ever_added=running_max(is_add(), PRECEDING_FRAME),
    )
    was_present = F.col("previous.op").eqNullSafe(ADD)
    kind = (
        F.when(is_add(), "repeated_add")
        .when(F.col("ever_added"), "repeated_delete")
        .otherwise("never_added")
    )
    return with_previous.filter(is_add() == was_present).select(
        "seq",
        "resource_key",
        "commit_ts",
        "g",
        kind.alias("kind"),
        F.col("previous.commit_ts").alias("previous_ts"),
    )


def container_growth(entries: DataFrame) -> DataFrame:
    """Compute each container's end-of-day size and quads added and removed, for each day with containment entries.

    Both windows run over rows already aggregated by day, so window partitions are bounded by the number of days.
    """
    containment_entries = entries.filter(F.col("g") == names().containment_graph)
    containment_entries = containment_entries.withColumn(
        "commit_day", F.col("commit_ts").cast("date")
    )
    is_present = is_add().cast("int")
    was_present = F.lag(is_present, 1, 0).over(
        Window.partitionBy(*_QUAD_GROUP_COLUMNS).orderBy("commit_day")
    )
    daily_changes = (
        with_sort_key(
            get_latest_entries(containment_entries, also_by=["commit_day"]),
            *HASH_COLUMNS,
        )
        .withColumn("step", is_present - was_present)
        .groupBy(*_KEY_COLUMNS, "commit_day")
        .agg(
            F.count_if(F.col("step") > 0).alias("gained"),
            F.count_if(F.col("step") < 0).alias("lost"),
        )
    )
    running_size = F.sum(F.col("gained") - F.col("lost")).over(
        Window.partitionBy(*_KEY_COLUMNS).orderBy("commit_day")
    )
    return daily_changes.select(
        *_KEY_COLUMNS, "commit_day", running_size.alias("size_after"), "gained", "lost"
    )
