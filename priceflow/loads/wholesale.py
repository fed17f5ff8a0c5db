"""Import wholesaler price lists into an append-only history, applying each file atomically.

Files are applied in the order received. Which rows insert a price depends on which files failed, and which files fail
depends on the prices inserted. The two are therefore resolved iteratively: irregular products are replayed in parallel,
excluding the files assumed to fail, and the conflict graph then determines which files actually fail. Suppliers whose
results did not change have converged, and the rest nearly always converge in a second iteration. Regular products
cannot cause a file to fail, so they are processed once, at the end.
"""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.loads.price_conflicts import (
    CHANGED_PRODUCT,
    find_conflicting_claims,
    find_failing_files,
)
from priceflow.loads.price_replay import (
    PRODUCT_KEY,
    PRICE_ROW_COLUMNS,
    STORED_FILE_NO,
    get_carryover_prices,
    assign_date_ranges,
    find_irregular_products,
    extract_price_changes,
    replay_prices,
)
from priceflow.loads.store import Store
from priceflow.operators.ranking import add_global_row_number
from priceflow.operators.skew import HOT_KEY_ROWS
from priceflow.operators.versions import first_version, get_latest_records
from priceflow.runtime import materialize, spread
from priceflow.sinks.append import MAX_FOLDERS
from priceflow.sources.price_lists import (
    get_accepted_prices,
    read_price_lists,
    rejected_files,
)

TABLES = ("suppliers", "products", "prices", "imports")

_SUPPLIER_COLUMNS = ("supplier_name", "region_id", "is_demo")

Tables = Mapping[str, DataFrame]


def import_price_lists(
    store: Store, files: DataFrame | None = None, hot_key_rows: int = HOT_KEY_ROWS
) -> Tables:
    """Import unprocessed files, by default from the input folder, and return the updated tables.

    All four tables are committed atomically, so after a restart each file is either applied and logged, or neither.
    Once the tables reach `MAX_FOLDERS` folders, the import compacts them by rewriting existing rows with the new ones.
    """
    ledger = store.wholesale
    if files is None:
        files = spread(store.inputs.table("price_list_files"))
    base_snapshot = ledger.latest()
    stored = {name: ledger.read(name, base_snapshot) for name in base_snapshot.schemas}
    if stored:
        files = files.join(stored["imports"], "file_id", "left_anti")
    to_write, retained_loads = (
        merge_price_lists(
            files, store.table("basket_categories"), stored, hot_key_rows
        ),
        base_snapshot.in_use,
    )
    if len(retained_loads) >= MAX_FOLDERS:
        to_write, retained_loads = {
            name: stored[name].unionByName(to_write[name]).hint("rebalance")
            for name in TABLES
        }, []
    staged = ledger.stage(to_write)
    ledger.commit(staged, lambda _: ([*retained_loads, staged.load], {}))
    new_snapshot = ledger.latest()
    return {name: ledger.read(name, new_snapshot) for name in TABLES}


def merge_price_lists(
    files: DataFrame,
    categories: DataFrame,
    stored: Tables | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> Tables:
    """Return the rows to append to the stored suppliers, products, prices and import log.

    A price is inserted unless it equals the price in effect on its date. A file is rejected for an invalid
    line, an unknown item, conflicting supplier or product attributes, or a second price for the same date.
    """
    lines = materialize(read_price_lists(files), "price-lines")
    validated = materialize(_validate_uploads(files, lines, categories), "uploads")
    uploads = add_global_row_number(validated, ["received_at", "file_id"], "file_no")
    candidates = uploads.filter("reason is null")
    rows = (
        get_accepted_prices(lines)
        .join(candidates.select("file_id", "supplier_name", "file_no"), "file_id")
        .select(*PRICE_ROW_COLUMNS)
    )
    supplier_records = candidates.select(*_SUPPLIER_COLUMNS, "file_id", "file_no")
    if stored:
        rows = rows.unionByName(_get_stored_prices(stored, rows))
        supplier_records = supplier_records.unionByName(
            stored["suppliers"].withColumn("file_no", F.lit(STORED_FILE_NO))
        )
    prices, failures = _resolve_conflicts(
        materialize(rows, "price-rows"), supplier_records, hot_key_rows
    )

    is_new = F.col("file_no") != STORED_FILE_NO
    suppliers = first_version(
        supplier_records.join(failures, "file_no", "left_anti"),
        ["supplier_name"],
        ["file_no"],
    )
    products = first_version(prices, PRODUCT_KEY, ["file_no", "line_no"]).filter(is_new)
    imports = (
        uploads.join(
            failures.selectExpr("file_no", "reason as conflict"), "file_no", "left"
        )
        .join(
            products.groupBy("file_no").agg(F.count("*").alias("new_products")),
            "file_no",
            "left",
        )
        .join(
            prices.groupBy("file_no").agg(F.count("*").alias("new_prices")),
            "file_no",
            "left",
        )
        .fillna(0, ["new_products", "new_prices"])
        .withColumn("reason", F.coalesce("reason", "conflict"))
    )
    return {
        "suppliers": suppliers.filter(is_new).select("file_id", *_SUPPLIER_COLUMNS),
        "products": products.select(*PRODUCT_KEY, "pack", "item_code"),
        "prices": prices.join(uploads.select("file_no", "file_id"), "file_no").select(
            *PRODUCT_KEY, "valid_from", "price_cents", "file_id"
        ),
        "imports": imports.select(
            "file_id",
            "supplier_name",
            "received_at",
            "new_products",
            "new_prices",
            "reason",
            "line_no",
        ),
    }


def price_history(tables: Tables) -> DataFrame:
    """Return all stored prices joined with their product attributes and supplier region."""
    return (
        tables["prices"]
        .join(tables["products"], list(PRODUCT_KEY))
        .join(tables["suppliers"].select("supplier_name", "region_id"), "supplier_name")
        .select(
            *PRODUCT_KEY,
            "valid_from",
            "price_cents",
            "pack",
            "item_code",
            "region_id",
            "file_id"
        )
    )


def get_effective_prices(tables: Tables, day: date) -> DataFrame:
    """Return each product's effective price as of `day`."""
    prices_to_date = tables["prices"].filter(F.col("valid_from") <= day).drop("file_id")
    return get_latest_records(prices_to_date, PRODUCT_KEY, ["valid_from"]).join(
        tables["products"], list(PRODUCT_KEY)
    )


def _validate_uploads(
    files: DataFrame, lines: DataFrame, categories: DataFrame
) -> DataFrame:
    """Validate each upload independently of other files, adding the line number and reason of any error."""
    prices = get_accepted_prices(lines)
    codes = categories.select(F.col("category_code").alias("item_code"))
    unknown_item_errors = (
        prices.join(codes, "item_code", "left_anti")
        .groupBy("file_id")
        .agg(F.min("line_no").alias("line_no"), F.lit("unknown_item").alias("reason"))
    )
    attributes = F.struct("pack", "item_code")
    by_product = prices.groupBy("file_id", "product_name").agg(
        (F.min(attributes) != F.max(attributes)).alias("differ")
    )
    inconsistent_files = (
        by_product.filter("differ")
        .select("file_id", F.lit(CHANGED_PRODUCT).alias("conflict"))
        .distinct()
    )
    return (
        files.select("file_id", *_SUPPLIER_COLUMNS, "received_at")
        .join(rejected_files(lines).unionByName(unknown_item_errors), "file_id", "left")
        .join(inconsistent_files, "file_id", "left")
        .withColumn("reason", F.coalesce("reason", "conflict"))
        .drop("conflict")
    )


def _get_stored_prices(stored: Tables, rows: DataFrame) -> DataFrame:
    """Return the stored prices of the products referenced in `rows`."""
    products = stored["products"].join(rows, list(PRODUCT_KEY), "left_semi")
    order_columns = {"file_no": F.lit(STORED_FILE_NO), "line_no": F.lit(0)}
    return (
        products.join(stored["prices"], list(PRODUCT_KEY))
        .withColumns(order_columns)
        .select(*PRICE_ROW_COLUMNS)
    )


def _resolve_conflicts(
    rows: DataFrame, supplier_records: DataFrame, hot_key_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the stored and newly inserted price rows, and the files rejected because of a conflict."""
    products = materialize(
        find_irregular_products(rows, hot_key_rows), "irregular-products"
    )
    irregular_rows = rows.join(products, list(PRODUCT_KEY), "left_semi")
    claims = materialize(
        find_conflicting_claims(irregular_rows, supplier_records), "contested-claims"
    )
    replayed, failures = _replay_until_converged(
        assign_date_ranges(irregular_rows, hot_key_rows), claims
    )
    regular_rows = rows.join(products, list(PRODUCT_KEY), "left_anti").join(
        failures, "file_no", "left_anti"
    )
    prices = (
        replayed.filter("not is_left_out")
        .select(*PRICE_ROW_COLUMNS)
        .union(extract_price_changes(regular_rows, hot_key_rows))
    )
    return materialize(prices, "added-prices"), failures


def _replay_until_converged(
    rows: DataFrame, claims: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replay until the failed files and the prices carried over between date ranges reach a fixed point."""
    excluded_files = claims.select("supplier_name", "file_no").limit(0)
    carryover = rows.withColumn("is_left_out", F.lit(False)).limit(0)
    converged = []
    while True:
        exclusion_flags = excluded_files.select(
            "file_no", F.lit(True).alias("is_left_out")
        )
        flagged = rows.join(exclusion_flags, "file_no", "left").fillna(
            {"is_left_out": False}
        )
        replayed = materialize(replay_prices(flagged, carryover), "replayed-prices")
        failures = materialize(
            find_failing_files(claims, replayed, excluded_files), "failed-files"
        )
        pending_suppliers = _find_changed_suppliers(
            excluded_files, failures, "file_no"
        ).union(
            _find_changed_suppliers(
                carryover, get_carryover_prices(replayed), *PRICE_ROW_COLUMNS[1:]
            )
        )
        pending_suppliers = materialize(
            pending_suppliers.distinct(), "unsettled-suppliers"
        )
        converged.append(
            [
                df.join(pending_suppliers, "supplier_name", "left_anti")
                for df in (replayed, failures)
            ]
        )
        if pending_suppliers.isEmpty():
            return tuple(
                reduce(DataFrame.unionByName, parts) for parts in zip(*converged)
            )
        rows, claims, excluded_files, carryover = (
            df.join(pending_suppliers, "supplier_name", "left_semi")
            for df in (rows, claims, failures, get_carryover_prices(replayed))
        )


def _find_changed_suppliers(
    one: DataFrame, other: DataFrame, *columns: str
) -> DataFrame:
    """Return the supplier of each row in the symmetric difference of two DataFrames."""
    combined = one.select("supplier_name", *columns).union(
        other.select("supplier_name", *columns)
    )
    return (
        combined.groupBy(*combined.columns)
        .count()
        .filter("count = 1")
        .select("supplier_name")
    )
