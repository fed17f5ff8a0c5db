"""Temporal and fallback joins. None of them fans out the rows of the left side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.operators.sequences import Ordering


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    strict: bool = False,
    sliced: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    With `strict`, the right row must be strictly earlier. Right rows must be unique per key and time,
    and all values come from the matched row, including nulls. Both sides are unioned and sorted rather
    than joined pairwise; set `sliced` if a key may have too many rows for one task.
    """
    value_columns = [name for name in right.columns if name not in keys]
    left_tagged = left.withColumns({"_time": F.col(left_time), "_turn": F.lit(0)})
    right_tagged = right.dropna(subset=[*keys, right_time]).select(
        *keys,
        F.col(right_time).alias("_time"),
        F.lit(1 if strict else -1).alias("_turn"),
        F.struct(*value_columns).alias("_offer"),
    )
    combined = left_tagged.unionByName(right_tagged, allowMissingColumns=True)
    matched = Ordering(keys, ["_time", "_turn"], sliced).scan(
        combined, previous={"_match": F.col("_offer")}
    )
    return matched.filter("_turn = 0").select(*left.columns, "_match.*")


def interval_join(
    facts: DataFrame, versions: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each fact to the version where `valid_from <= time_col < valid_to`; a null `valid_to` is open-ended.

    If versions overlap, the latest start is used, with ties broken by the other columns, descending.
    Each key's versions are collected into an array to avoid a second pass over the facts. This suits
    dimensions that change monthly; for long event histories use `asof_join`.
    """
    value_columns = [
        name
        for name in versions.columns
        if name not in (*keys, "valid_from", "valid_to")
    ]
    version_array = F.collect_list(F.struct("valid_from", *value_columns, "valid_to"))
    versions_by_key = versions.groupBy(*keys).agg(
        F.sort_array(version_array, asc=False).alias("_versions")
    )
    fact_time = F.col(time_col)
    valid_versions = F.filter(
        "_versions",
        lambda v: (v["valid_from"] <= fact_time)
        & (v["valid_to"].isNull() | (fact_time < v["valid_to"])),
    )
    matched = facts.join(versions_by_key, list(keys), "left").withColumn(
        "_match", F.get(valid_versions, 0)
    )
    return matched.select(*facts.columns, *[f"_match.{name}" for name in value_columns])


def fallback_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    scope_col: str,
    default_scope: object,
    matched_scope_col: str,
) -> DataFrame:
    """Look up values in each row's scope, falling back to `default_scope`.

    `matched_scope_col` records the scope used. Lookup rows whose values are all null are treated as missing.
    """
    value_columns = [name for name in lookup.columns if name not in (*keys, scope_col)]
    scoped_lookup = lookup.dropna(how="all", subset=value_columns).select(
        *keys,
        scope_col,
        F.struct(*value_columns, F.col(scope_col).alias(matched_scope_col)).alias(
            "_own"
        ),
    )
    default_lookup = scoped_lookup.filter(F.col(scope_col) == default_scope).select(
        *keys, F.col("_own").alias("_default")
    )
    return (
        rows.join(scoped_lookup, [*keys, scope_col], "left")
        .join(default_lookup, list(keys), "left")
        .withColumn("_match", F.coalesce("_own", "_default"))
        .select(*rows.columns, "_match.*")
    )
