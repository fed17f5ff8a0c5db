"""Detect conflicts between price lists, modelled as a graph of files and the keys they write.

A key (`slot`) identifies a supplier's attributes, a product's attributes, or a product's price on a date. A claim is
a file's value for a key. The first successful file to write a key sets its value, and any later file that claims a
different value fails. The first writer's success may depend on its own conflicts, transitively through any number
of files.

The graph contains only keys with conflicting values. Joins resolve those whose first writer is known to succeed.
The remaining dependency chains are resolved in a single pass per supplier, regardless of their length.
"""

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.functions.columns import named_struct
from priceflow.loads.price_replay import STORED_FILE_NO
from priceflow.operators.skew import skew_join_aggregate

CHANGED_PRODUCT = "changed_product"
# In priority order: a file with several kinds of conflict is reported with the first matching reason.
CONFLICT_REASONS = (CHANGED_PRODUCT, "conflicting_price", "changed_supplier")
_TERMS, _PRICE, _SUPPLIER = range(len(CONFLICT_REASONS))

_SLOT_KEY = ("supplier_name", "slot")
_EDGE_COLUMNS = (
    "supplier_name",
    "file_no",
    "slot",
    "value",
    "kind",
    "holds",
    "is_open",
)
_ROWS_PER_BATCH = 10_000


def find_conflicting_claims(price_rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the claims from price rows and uploads on keys that have more than one distinct value."""

    def build_claim(
        kind: int, slot_cols: list[str], value_cols: list[str], line_no: Column
    ) -> Column:
        json_cols = (F.to_json(F.struct(*names)) for names in (slot_cols, value_cols))
        return named_struct(
            kind=F.lit(kind), **dict(zip(("slot", "value"), json_cols)), line_no=line_no
        )

    null_line_no = F.lit(None).cast("int")
    row_claims = F.array(
        build_claim(_TERMS, ["product_name"], ["pack", "item_code"], null_line_no),
        build_claim(
            _PRICE, ["product_name", "valid_from"], ["price_cents"], F.col("line_no")
        ),
    )
    upload_claims = F.array(
        build_claim(
            _SUPPLIER, ["supplier_name"], ["region_id", "is_demo"], null_line_no
        )
    )
    claims = price_rows.select("supplier_name", "file_no", F.inline(row_claims)).union(
        uploads.select("supplier_name", "file_no", F.inline(upload_claims))
    )
    conflicting_slots = (
        claims.groupBy(*_SLOT_KEY)
        .agg((F.min("value") < F.max("value")).alias("differ"))
        .filter("differ")
    )
    return skew_join_aggregate(claims, conflicting_slots, _SLOT_KEY, "left_semi")


def find_failing_files(
    claims: DataFrame, added_prices: DataFrame, excluded_files: DataFrame
) -> DataFrame:
    """Return the files that fail on a conflict, with their `reason`, given a replay without `excluded_files`.

    An incoming price only sets the value for its date if its row is in the replay's `added_prices`. For each supplier,
    the result is correct up to and including the first file that `excluded_files` misclassifies, so it is fully
    correct once the two match.
    """
    added_lines = added_prices.filter(F.col("file_no") != STORED_FILE_NO).select(
        "file_no", "line_no", F.lit(True).alias("is_added")
    )
    sets_value = (
        F.col("line_no").isNull()
        | (F.col("file_no") == STORED_FILE_NO)
        | F.col("is_added").isNotNull()
    )
    claims = claims.join(added_lines, ["file_no", "line_no"], "left").withColumn(
        "holds", sets_value
    )
    first_writers = (
        claims.filter("holds")
        .groupBy(*_SLOT_KEY)
        .agg(
            F.min("file_no").alias("first_holder"),
            F.min_by("value", "file_no").alias("first_value"),
        )
    )
    candidate_claims = skew_join_aggregate(claims, first_writers, _SLOT_KEY).filter(
        "file_no >= first_holder"
    )
    is_conflict = F.col("value") != F.col("first_value")

    unresolved_files = (
        candidate_claims.filter(is_conflict)
        .select("file_no")
        .union(excluded_files.select("file_no"))
        .distinct()
    )
    unresolved_writers = unresolved_files.select(
        F.col("file_no").alias("first_holder"), F.lit(True).alias("is_open")
    )
    edges = (
        skew_join_aggregate(
            candidate_claims, unresolved_writers, ["first_holder"], "left"
        )
        .filter(F.col("is_open") | is_conflict)
        .select(*_EDGE_COLUMNS)
    )
    sorted_edges = edges.repartition("supplier_name").sortWithinPartitions(
        "supplier_name", "file_no"
    )
    return sorted_edges.mapInArrow(
        _resolve_conflict_batches, "supplier_name string, file_no long, reason string"
    )


def _resolve_conflict_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = (edge for batch in batches for edge in zip(*batch.to_pydict().values()))
    failures = (
        failure
        for _, supplier_edges in groupby(edges, itemgetter(0))
        for failure in _resolve_supplier_conflicts(supplier_edges)
    )
    for chunk in batched(failures, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), ["supplier_name", "file_no", "reason"])


def _resolve_supplier_conflicts(
    edges: Iterator[tuple],
) -> Iterator[tuple[str, int, str]]:
    """Yield one supplier's failing files in order. An edge not marked `is_open` is already a confirmed conflict."""
    slot_values: dict[str, str] = {}
    for file_key, file_edges in groupby(edges, itemgetter(0, 1)):
        claims = [edge[2:] for edge in file_edges]
        if conflict_kinds := [
            kind
            for slot, value, kind, _, is_open in claims
            if not is_open or slot_values.get(slot, value) != value
        ]:
            yield *file_key, CONFLICT_REASONS[min(conflict_kinds)]
        else:
            slot_values.update(
                (slot, value) for slot, value, _, sets_value, _ in claims if sets_value
            )
