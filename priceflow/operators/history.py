"""Build type 2 slowly changing dimensions (SCD2) from events, data coverage or snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceflow.functions.columns import any_of
from priceflow.operators.sequences import Ordering, apply_ordered_by_key, keep_changes
from priceflow.operators.skew import HOT_KEY_ROWS


def scd2_from_events(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked: Sequence[str],
    untracked: Sequence[str],
    end_flag_col: str,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Build an SCD2 history from partial-update events, which must be unique per key and time.

    A key's first event opens a version, as does any event that changes a tracked attribute; untracked
    attributes are only forward-filled. The first event where `end_flag_col` is true closes the history.
    Each version has its event's columns plus `version_no`, `valid_from` and an exclusive
    `valid_to`.
    """
    attributes = [*tracked, *untracked]
    state = {name: F.coalesce(name, f"_was_{name}") for name in attributes}
    has_changed = any_of(
        ~state[name].eqNullSafe(F.col(f"_was_{name}")) for name in tracked
    )

    def build_versions(df: DataFrame, ordering: Ordering) -> DataFrame:
        with_previous = ordering.scan(
            df,
            previous={f"_was_{name}": F.col(name) for name in attributes},
            totals={"_events": F.lit(1), "_ends": F.col(end_flag_col).cast("int")},
        )
        boundary_events = with_previous.filter("_ends = 0").filter(
            F.expr("_events = 0") | has_changed | F.col(end_flag_col)
        )
        numbered = ordering.scan(
            boundary_events.withColumns(state).select(*events.columns),
            following={"valid_to": F.col(time_col)},
            totals={"version_no": F.lit(1)},
        )
        return numbered.filter(~F.col(end_flag_col)).withColumn(
            "version_no", F.expr("int(version_no + 1)")
        )

    history = apply_ordered_by_key(
        events, keys, [time_col], build_versions, hot_key_rows
    )
    return history.withColumnRenamed(time_col, "valid_from").drop(end_flag_col)


def scd2_from_coverage(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign validity intervals to numbered versions within the data coverage, `first_month` through `last_month`.

    Version 1 starts at `first_month`; later versions start at `seen_month`, clamped to the coverage. The
    exclusive `valid_to` is the next version's start or the month after `last_month`. Empty intervals are dropped.
    """
    clamped_month = F.least(F.greatest("seen_month", "first_month"), "last_month")
    start = F.when(F.col("version_no") == 1, F.col("first_month")).otherwise(
        clamped_month
    )
    next_start = F.lead("valid_from").over(
        Window.partitionBy(*keys).orderBy("version_no")
    )
    return (
        versions.withColumn("valid_from", start)
        .withColumn("valid_to", F.coalesce(next_start, F.add_months("last_month", 1)))
        .filter("valid_from < valid_to")
    )


def scd2_merge_snapshots(
    history: DataFrame | None,
    snapshots: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Merge any number of snapshots into a monthly SCD2 history, as if applied sequentially in `order`.

    A new key starts at its snapshot's `first_month`. A change starts at the snapshot's `last_month`, but
    at least a month after the previous version's start. Keys missing from a snapshot stay open. The
    history contains the keys, `valid_from`, an inclusive `valid_through` and the tracked columns.
    """
    states = snapshots.select(*keys, *tracked, *order, "first_month", "last_month")
    if history is not None:
        # Open versions have nulls in the order columns, so they sort before every snapshot.
        open_versions = history.filter("valid_through is null").withColumnRenamed(
            "valid_from", "first_month"
        )
        states = states.unionByName(
            open_versions.drop("valid_through"), allowMissingColumns=True
        )

    # start(n) = max(target_start(n), start(n-1) + 1) unrolls to n + the running maximum of target_start(k) - k.
    window = Window.partitionBy(*keys).orderBy(*order)
    version_no = F.col("_number")
    target_start = F.when(version_no == 1, F.col("first_month")).otherwise(
        F.col("last_month")
    )
    merged = (
        keep_changes(states, keys, order, tracked)
        .withColumn("_number", F.row_number().over(window))
        .withColumn(
            "valid_from",
            F.add_months(
                F.max(F.add_months(target_start, -version_no)).over(window), version_no
            ),
        )
        .withColumn(
            "valid_through", F.add_months(F.lead("valid_from").over(window), -1)
        )
        .select(*keys, "valid_from", "valid_through", *tracked)
    )
    return (
        merged
        if history is None
        else merged.unionByName(history.filter("valid_through is not null"))
    )
