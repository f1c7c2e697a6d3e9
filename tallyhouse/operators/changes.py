"""Operators for change data capture (CDC) feeds with duplicate and out-of-order events.

Changes to an ``id`` are ordered by ``change_id``, regardless of timestamp or arrival order. Rows with the same
``change_id`` are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ordering import (
    sort_into_partitions,
    with_next,
    with_previous,
    with_running_sum,
)
from tallyhouse.operators.summary import Summary
from tallyhouse.scratch import materialize

INSERT, DELETE = "I", "D"


def latest_per_key(df: DataFrame, key: str, sequence_col: str) -> DataFrame:
    """Return the row with the highest ``sequence_col`` per key. Hot keys are pre-aggregated before the shuffle."""
    value_cols = [name for name in df.columns if name != key]
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), sequence_col).alias("_latest")
    )
    return latest.select(key, "_latest.*").select(*df.columns)


def build_version_history(
    base_df: DataFrame, changes_df: DataFrame, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of ``tracked_cols`` for each ``id``, with ``valid_from`` and ``valid_to``.

    A base row opens the first version, with a null ``valid_from``. A delete closes the current version. Any
    other change closes it and opens the next, unless the tracked values are unchanged.

    Rows without changes skip the sort. The rest are sorted into evenly sized range partitions, so an id with a
    large share of all changes is processed by many tasks.
    """
    changed_ids = Lookup(changes_df.select("id").distinct(), ["id"])
    null_ts = F.lit(None).cast(changes_df.schema["changed_at"].dataType)
    tracked_values = F.struct(*tracked_cols)

    # An event's state holds the tracked values after the change, or null for a delete. Deduplicate before
    # sorting, since range partitioning cannot split identical rows across partitions.
    state = F.when(F.col("op") != DELETE, tracked_values).alias("state")
    events = changes_df.select("id", "change_id", "changed_at", state).distinct()
    initial_states = changed_ids.attach(base_df, "semi").select(
        "id", tracked_values.alias("state")
    )
    events = materialize(events.unionByName(initial_states, allowMissingColumns=True))
    events = sort_into_partitions(events, ["id", F.asc_nulls_first("change_id")])

    transitions = materialize(
        with_previous(events, "before", "state", ["id"])
        .filter(~F.col("state").eqNullSafe(F.col("before")))
        .drop("before", "change_id")
    )
    opens_version = F.col("state").isNotNull()
    transitions = with_running_sum(
        transitions, "version_no", opens_version.cast("int"), ["id"]
    )
    versions = (
        with_next(transitions, "valid_to", "changed_at", ["id"])
        .filter(opens_version)
        .select(
            "id",
            F.col("version_no").cast("int"),
            "state.*",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
        )
    )
    return versions.union(
        changed_ids.attach(base_df, "anti").select(
            "id", F.lit(1), *tracked_cols, null_ts, null_ts
        )
    )


def summary_as_of(
    versions: DataFrame, summary: Summary, timestamps: Sequence[str]
) -> DataFrame:
    """Summarise the rows of a :func:`build_version_history` result that are active at each ``as_of`` timestamp.

    Among an id's open and close events at or before a timestamp, the last in version order determines its state,
    even if event times are out of order. Unchanged rows are summarised once for all timestamps and are not shuffled.
    """
    as_of = F.col("as_of")
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    exploded_timestamps = F.explode(
        F.array_distinct(F.lit(list(timestamps)).cast("array<timestamp_ntz>"))
    )
    never_changed = valid_from.isNull() & valid_to.isNull()
    open_seq = 2 * F.col("version_no").cast("long")
    event_seq = F.when(valid_to <= as_of, open_seq + 1).when(
        valid_from.isNull() | (valid_from <= as_of), open_seq
    )
    active_versions = (
        versions.filter(~never_changed)
        .withColumn("as_of", exploded_timestamps)
        .groupBy("as_of", "id")
        .agg(
            F.max(event_seq).alias("step"),
            F.max_by(F.struct(*versions.columns), event_seq).alias("version"),
        )
        .filter(F.col("step") % 2 == 0)
        .select("as_of", "version.*")
    )
    as_of_summary = Summary(("as_of", *summary.keys), summary.measures)
    unchanged_totals = summary.of(versions.filter(never_changed)).withColumn(
        "as_of", exploded_timestamps
    )
    return as_of_summary.roll_up(
        as_of_summary.of(active_versions).unionByName(unchanged_totals),
        *as_of_summary.keys,
    )
