"""Find the price-list rows that add a price to their product's history.

Rows are applied in `file_no`, `line_no` order; stored prices are file 0. If a product's rows are in date order and
have no conflicts, a row adds a price when it differs from the previous row, so window functions are sufficient.

For an irregular product, whether a row adds a price depends on which earlier rows did, so its rows are replayed. A
row can only be affected by rows with the same or an earlier date, so the replay can run in date order instead of
arrival order. Its state is then limited to a few added prices, at most one per day. This allows a hot product to be
partitioned into date ranges, each replayed in its own task and seeded with the prices added by earlier ranges.
"""

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceflow.operators.sequences import Ordering, apply_ordered_by_key
from priceflow.operators.skew import HOT_KEY_ROWS, find_hot_keys
from priceflow.runtime import materialize

PRODUCT_KEY = ("supplier_name", "product_name")
PRICE_ROW_COLUMNS = (
    *PRODUCT_KEY,
    "valid_from",
    "price_cents",
    "pack",
    "item_code",
    "file_no",
    "line_no",
)
STORED_FILE_NO = 0

# Stored prices all have line number 0, so `valid_from` breaks the tie.
_REPLAY_ORDER = ("file_no", "line_no", "valid_from")


def find_irregular_products(
    price_rows: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return products with an out-of-order date, conflicting prices for a date, or a changed pack or item code.

    No other product can cause a file to fail, regardless of which files are excluded.
    """
    is_irregular = """valid_from < before.valid_from
        or (valid_from = before.valid_from and price_cents != before.price_cents)
        or pack != before.pack or item_code != before.item_code"""
    return (
        _with_previous_row(price_rows, hot_key_rows)
        .filter(is_irregular)
        .select(*PRODUCT_KEY)
        .distinct()
    )


def extract_price_changes(
    price_rows: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return stored prices and price changes. The input must omit irregular products and excluded files."""
    is_changed = ~F.col("price_cents").eqNullSafe(F.col("before.price_cents"))
    return (
        _with_previous_row(price_rows, hot_key_rows)
        .filter(is_changed | _is_stored())
        .select(*PRICE_ROW_COLUMNS)
    )


def assign_date_ranges(
    price_rows: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Tag materialized rows with their `range` number and their product's `last_range`. Only hot products are split.

    Ranges are balanced by row count, so even the rows of a single date can span several ranges.
    """
    single_range = price_rows.withColumns({"range": F.lit(0), "last_range": F.lit(0)})
    if (hot_keys := find_hot_keys(price_rows, PRODUCT_KEY, hot_key_rows)) is None:
        return single_range
    hot_keys = materialize(hot_keys, "busy-products")
    num_partitions = int(
        price_rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_rows = price_rows.join(
        hot_keys, list(PRODUCT_KEY), "left_semi"
    ).repartitionByRange(num_partitions, *PRODUCT_KEY, "valid_from", "file_no")
    # Range boundaries are sampled, so materialize the result to keep them stable.
    partitioned = materialize(
        hot_rows.withColumn("range", F.spark_partition_id()), "date-ranges"
    )
    last_ranges = partitioned.groupBy(*PRODUCT_KEY).agg(
        F.max("range").alias("last_range")
    )
    return single_range.join(hot_keys, list(PRODUCT_KEY), "left_anti").unionByName(
        partitioned.join(last_ranges, list(PRODUCT_KEY))
    )


def get_carryover_prices(added_prices: DataFrame) -> DataFrame:
    """Return the added prices that must carry over to later ranges of the same product."""
    return added_prices.filter("range < last_range and not is_left_out")


def replay_prices(price_rows: DataFrame, carryover: DataFrame) -> DataFrame:
    """Return the rows that are stored, add a price, or would add one if their file were not marked `is_left_out`.

    `carryover` is an estimate of what `get_carryover_prices` will return for this replay. The result is correct once
    the two match. The first range never depends on the estimate, so each iteration resolves at least one more range.
    """
    later_ranges = F.explode(F.sequence(F.col("range") + 1, F.col("last_range")))
    context = carryover.withColumns({"range": later_ranges, "is_context": F.lit(True)})
    partition_cols = [*PRODUCT_KEY, "range"]
    ordered = (
        price_rows.withColumn("is_context", F.lit(False))
        .unionByName(context)
        .repartition(*partition_cols)
        .withColumns(
            {
                "turn": F.expr("file_no * 4294967296 + line_no"),
                "is_fixed": _is_stored() | F.col("is_context"),
            }
        )
        .withColumn(
            "is_first",
            F.row_number().over(
                Window.partitionBy(*partition_cols).orderBy("valid_from", "turn")
            )
            == 1,
        )
    )
    return (
        ordered.mapInArrow(_sweep_dates, ordered.schema)
        .filter("not is_context")
        .select(*price_rows.columns)
    )


def _sweep_dates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filter rows in date order, tracking the current date's effective price as of each sequence number (`turn`)."""
    seq_nos: list[int] = []
    prices: list[int] = []

    def apply_row(
        is_first: bool, seq_no: int, price: int, is_fixed: bool, is_excluded: bool
    ) -> bool:
        if is_first:
            del seq_nos[:], prices[:]
        insert_at = bisect_left(seq_nos, seq_no)
        adds_price = is_fixed or not insert_at or prices[insert_at - 1] != price
        if adds_price and not is_excluded:
            # From this sequence number on, the price supersedes all earlier-dated ones, even those that arrived later.
            seq_nos[insert_at:], prices[insert_at:] = [seq_no], [price]
        return adds_price

    for batch in batches:
        columns = (
            batch.select(["is_first", "turn", "price_cents", "is_fixed", "is_left_out"])
            .to_pydict()
            .values()
        )
        yield batch.filter(pa.array(map(apply_row, *columns), pa.bool_()))


def _is_stored() -> Column:
    return F.col("file_no") == STORED_FILE_NO


def _with_previous_row(price_rows: DataFrame, hot_key_rows: int) -> DataFrame:
    def add_lag(df: DataFrame, ordering: Ordering) -> DataFrame:
        return ordering.scan(
            df,
            previous={
                "before": F.struct("valid_from", "price_cents", "pack", "item_code")
            },
        )

    return apply_ordered_by_key(
        price_rows.select(*PRICE_ROW_COLUMNS),
        PRODUCT_KEY,
        _REPLAY_ORDER,
        add_lag,
        hot_key_rows,
    )
