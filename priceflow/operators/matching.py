"""Null-safe joins and source-labelled unions."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " and ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def union_sources(tables: Mapping[str, DataFrame | None], label_col: str) -> DataFrame:
    """Union tables with the same schema, prepending each one's name as `label_col` and skipping None entries."""
    labelled = [
        table.select(F.lit(name).alias(label_col), "*")
        for name, table in tables.items()
        if table is not None
    ]
    if not labelled:
        raise ValueError(f"there is no table for any {label_col}")
    return reduce(DataFrame.unionByName, labelled)
