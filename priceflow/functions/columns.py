"""Building blocks for other column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def named_struct(**fields: Column) -> Column:
    return F.struct(*alias_columns(fields))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def first_matching_key(conditions: Mapping[object, Column]) -> Column:
    """Return the key of the first true condition, or null if none match. Later conditions are not evaluated."""
    (key, condition), *rest = conditions.items()
    return reduce(
        lambda acc, branch: acc.when(branch[1], branch[0]), rest, F.when(condition, key)
    )


def all_matching_keys(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the keys of all true conditions."""
    return F.array_compact(
        F.array(*[F.when(condition, key) for key, condition in conditions.items()])
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` only once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def explode_non_null(value: ColumnOrName) -> Column:
    """Wrap the value in a generator that drops the row if the value is null.

    Predicate pushdown inlines a column's expression into every filter on it, but never past a generator.
    Use this to filter on an expensive expression without recomputing it.
    """
    return F.explode(F.array_compact(F.array(value)))


def all_fields_non_null(records: ColumnOrName, *fields: str) -> Column:
    """Check whether the given fields are non-null in every struct of an array."""
    return F.forall(
        records, lambda record: all_of(record[name].isNotNull() for name in fields)
    )


def count_distinct_structs(records: ColumnOrName, *fields: str) -> Column:
    """Count distinct combinations of the given fields in an array of structs. Null counts as one value."""
    if len(fields) == 1:
        return F.size(F.array_distinct(to_column(records)[fields[0]]))
    # Spark hashes strings but compares structs pairwise, so concatenate the fields into a string key.
    keys = F.transform(
        records, lambda record: F.concat_ws("\0", *[record[name] for name in fields])
    )
    return F.size(F.array_distinct(keys))


def has_duplicates(records: ColumnOrName, *fields: str) -> Column:
    """Check whether an array of structs has duplicates on the given fields."""
    return count_distinct_structs(records, *fields) < F.size(records)
