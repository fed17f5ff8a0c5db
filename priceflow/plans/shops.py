"""Build product history in business time from the shops' CDC log.

The log records commit time, while these tables use effective time, so a backdated price applies to
the correct period even if entered months late. Truncates are captured but do not affect history.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.functions.columns import first_matching_key, alias_columns
from priceflow.functions.dates import local_month
from priceflow.functions.parsing import parse_date, read_instant
from priceflow.functions.privacy import pseudonymize
from priceflow.functions.rates import safe_divide
from priceflow.operators.grids import fill_missing_months
from priceflow.operators.history import scd2_from_events
from priceflow.operators.joins import asof_join
from priceflow.operators.resample import last_non_null
from priceflow.operators.sequences import forward_fill
from priceflow.operators.skew import HOT_KEY_ROWS
from priceflow.operators.versions import first_version, get_latest_records
from priceflow.operators.windows import MonthlySeries
from priceflow.sources.change_log import CHANGE_KEY, parse_row_images

PRODUCT_MONTH_KEY = ("product_id", "ref_month")
TRACKED_COLUMNS = ("product_name", "item_code", "price_cents", "cost_cents")
STATE_COLUMNS = ("shop_id", *TRACKED_COLUMNS)

_IS_PRODUCT_EVENT = """record_id is not null and (
    table_name = 'product' and op in ('r', 'I', 'U', 'D')
    or table_name in ('price_change', 'cost_change') and op in ('r', 'I'))"""


def _parse_long_field(field: str) -> Column:
    return F.col("after")[field].try_cast("bigint")


def extract_product_events(change_log: DataFrame) -> DataFrame:
    """Extract typed product events from the change log. Unset or unparseable fields are null.

    Edit events never set price or cost, because those updates come from separate tables.
    """
    after = F.col("after")
    type_col = F.col("event_type")
    event_type = first_matching_key(
        {
            "price": F.col("table_name") == "price_change",
            "cost": F.col("table_name") == "cost_change",
            "edit": F.col("op") == "U",
            "delete": F.col("op") == "D",
        }
    ).otherwise("create")
    uses_commit_time = type_col.isin("edit", "delete")
    sets_attributes = type_col.isin("create", "edit")
    business_time = F.when(type_col == "create", after["created_at"]).otherwise(
        after["applied_at"]
    )

    def parse_cents(amount_type: str) -> Column:
        initial = F.when(
            type_col == "create", _parse_long_field(f"initial_{amount_type}_cents")
        )
        return initial.when(
            type_col == amount_type, _parse_long_field(f"new_{amount_type}_cents")
        )

    fields = {
        "product_id": F.when(
            type_col.isin("price", "cost"), _parse_long_field("product_id")
        ).otherwise(F.col("record_id")),
        "effective_at": F.when(uses_commit_time, F.col("committed_at")).otherwise(
            read_instant(business_time)
        ),
        "shop_id": F.when(sets_attributes, _parse_long_field("shop_id")),
        "product_name": F.when(sets_attributes, after["name"]),
        "item_code": F.when(sets_attributes, after["item_code"]),
        "price_cents": parse_cents("price"),
        "cost_cents": parse_cents("cost"),
    }
    changes = parse_row_images(change_log.filter(_IS_PRODUCT_EVENT)).withColumn(
        "event_type", event_type
    )
    return changes.select(*CHANGE_KEY, "event_type", *alias_columns(fields))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Remove duplicate events caused by redelivery or by overlap between the snapshot and inserts."""
    occurrence = F.when(F.col("op").isin("U", "D"), F.col("lsn"))
    dedup_key = ["record_id", "event_type", "occurrence"]
    return first_version(
        events.withColumn("occurrence", occurrence), dedup_key, ["lsn", "op"]
    ).drop("occurrence")


def product_instants(events: DataFrame) -> DataFrame:
    """Deduplicate events and merge them into one row per product and effective timestamp.

    Each state column takes its last non-null value in log order, or null if no event sets it.
    """
    deduplicated = deduplicate_events(events.drop("table_name"))
    log_order = F.struct("lsn", "event_type", "record_id")
    return (
        deduplicated.dropna(subset=["product_id", "effective_at"])
        .groupBy("product_id", "effective_at")
        .agg(
            F.max(log_order)["lsn"].alias("lsn"),
            F.max(log_order)["event_type"].alias("event_type"),
            *[last_non_null(name, log_order).alias(name) for name in STATE_COLUMNS],
            F.bool_or(F.col("event_type") == "delete").alias("is_deleted"),
        )
    )


def product_timeline(
    instants: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Forward-fill merged events to get each product's full state at every effective timestamp."""
    sparse = instants.withColumn("is_deleted", F.when(F.col("is_deleted"), True))
    filled = forward_fill(
        sparse,
        ["product_id"],
        ["effective_at"],
        [*STATE_COLUMNS, "is_deleted"],
        hot_key_rows,
    )
    return filled.fillna({"is_deleted": False})


def product_price_history(
    instants: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Build the SCD Type 2 history of each product's name, item, price and cost."""
    versions = scd2_from_events(
        instants.drop("lsn"),
        ["product_id"],
        "effective_at",
        TRACKED_COLUMNS,
        ["shop_id"],
        "is_deleted",
        hot_key_rows,
    )
    return versions.selectExpr(
        "product_id",
        "version_no",
        "concat_ws('-', product_id, version_no) as version_id",
        *STATE_COLUMNS,
        "event_type as opened_by",
        "valid_from",
        "valid_to",
        "valid_to is null as is_current",
    )


def get_current_shops(change_log: DataFrame, secret: str | None = None) -> DataFrame:
    """Return the latest region and tax hash for each shop, including deleted shops.

    A captured log already contains the hash. For a raw log, it is computed if `secret` is provided.
    """
    upserts = parse_row_images(
        change_log.filter("table_name = 'shop' and op in ('r', 'I', 'U')")
    )
    tax_hash = F.col("after")["tax_hash"]
    if secret is not None:
        tax_hash = F.coalesce(pseudonymize(F.col("after")["tax_id"], secret), tax_hash)
    shops = upserts.select(
        F.col("record_id").alias("shop_id"),
        _parse_long_field("region_id").alias("region_id"),
        tax_hash.alias("tax_hash"),
        "lsn",
        "op",
    )
    return get_latest_records(shops, ["shop_id"], ["lsn", "op"]).drop("lsn", "op")


def build_month_end_snapshots(
    instants: DataFrame, shops: DataFrame, current_month: date, time_zone: str
) -> DataFrame:
    """Return each product's shop, item, price, cost and margin at every month end in local time.

    Snapshots run through the deletion month, or the current month for active products. Events are aggregated
    by month before any sort, so a product with millions of price changes does not skew the window partitions.
    """
    state_cols = ["shop_id", "item_code", "price_cents", "cost_cents"]
    months = instants.groupBy(
        "product_id", local_month("effective_at", time_zone).alias("ref_month")
    ).agg(
        *[last_non_null(name, "effective_at").alias(name) for name in state_cols],
        F.min("effective_at").alias("born_at"),
        F.min(F.when(F.col("is_deleted"), F.col("effective_at"))).alias("deleted_at"),
    )
    series = MonthlySeries("product_id")
    snapshots = months.withColumns(
        {
            **{
                name: F.last(name, ignorenulls=True).over(series.so_far)
                for name in state_cols
            },
            **{
                name: F.min(name).over(series.whole)
                for name in ("born_at", "deleted_at")
            },
        }
    ).filter("deleted_at is null or born_at < deleted_at")
    last_month = F.coalesce(local_month("deleted_at", time_zone), F.lit(current_month))
    margin = (
        safe_divide(
            F.col("price_cents").cast("double") - F.col("cost_cents"), "price_cents"
        )
        * 100
    )
    return (
        fill_missing_months(
            snapshots, ["product_id"], until=last_month, carried=state_cols
        )
        .select(*PRODUCT_MONTH_KEY, *state_cols)
        .withColumns(
            {
                "margin_pct": margin,
                "price_change_pct": series.period_change("price_cents"),
            }
        )
        .join(shops, "shop_id", "left")
    )


def with_price_version(
    snapshots: DataFrame, history: DataFrame, time_zone: str, *columns: str
) -> DataFrame:
    """Add `columns` from each product's latest price version as of month end."""
    versions = history.select(
        "product_id",
        local_month("valid_from", time_zone).alias("opened_in"),
        "version_no",
        *columns,
    )
    month_end_versions = get_latest_records(
        versions, ["product_id", "opened_in"], ["version_no"]
    ).drop("version_no")
    return asof_join(
        snapshots, month_end_versions, ["product_id"], "ref_month", "opened_in"
    ).drop("opened_in")


def monthly_sales(change_log: DataFrame) -> DataFrame:
    """Return the latest sales record per product and month, so corrections supersede earlier reports."""
    after = F.col("after")
    sales = parse_row_images(
        change_log.filter("table_name = 'monthly_sale' and op in ('r', 'I')")
    ).select(
        _parse_long_field("product_id").alias("product_id"),
        parse_date(after["ref_month"], "yyyy-MM-dd").alias("ref_month"),
        after["quantity"].try_cast("decimal(14,3)").alias("quantity"),
        _parse_long_field("revenue_cents").alias("revenue_cents"),
        F.struct(read_instant(after["registered_at"]), "lsn", "record_id").alias(
            "recency"
        ),
    )
    return get_latest_records(sales, PRODUCT_MONTH_KEY, ["recency"]).drop("recency")


def product_month_state(
    snapshots: DataFrame, history: DataFrame, sales: DataFrame, time_zone: str
) -> DataFrame:
    """Join month-end snapshots to the effective price version and monthly sales."""
    return (
        with_price_version(snapshots, history, time_zone, "version_id")
        .join(sales, list(PRODUCT_MONTH_KEY), "left")
        .select(
            *PRODUCT_MONTH_KEY,
            *(
                "version_id",
                "shop_id",
                "region_id",
                "tax_hash",
                "item_code",
                "price_cents",
                "cost_cents",
            ),
            *("quantity", "revenue_cents", "margin_pct", "price_change_pct"),
        )
    )


def current_shop_prices(change_log: DataFrame) -> DataFrame:
    """Return each active product's latest price change, even if future-dated, falling back to its initial price."""
    after = F.col("after")
    products = _get_active_records(
        change_log,
        "product",
        shop_id=_parse_long_field("shop_id"),
        product_name=after["name"],
        item_code=after["item_code"],
        initial_cents=_parse_long_field("initial_price_cents"),
        created_at=read_instant(after["created_at"]),
    ).withColumnRenamed("record_id", "product_id")
    changes = _get_active_records(
        change_log,
        "price_change",
        product_id=_parse_long_field("product_id"),
        new_cents=_parse_long_field("new_price_cents"),
        applied_at=read_instant(after["applied_at"]),
    )
    latest = get_latest_records(
        changes.dropna(), ["product_id"], ["applied_at", "record_id"]
    )
    return products.join(latest, "product_id", "left").selectExpr(
        *("product_id", "shop_id", "product_name", "item_code"),
        "coalesce(new_cents, initial_cents) as price_cents",
        "coalesce(applied_at, created_at) as valid_from",
        "new_cents is null as is_initial",
    )


def _get_active_records(
    change_log: DataFrame, table: str, **fields: Column
) -> DataFrame:
    """Return `fields` from the latest version of each record in `table`, excluding deleted records."""
    changes = parse_row_images(
        change_log.filter(
            (F.col("table_name") == table) & F.col("record_id").isNotNull()
        )
    )
    is_live = F.expr("op != 'D' and after is not null as is_live")
    records = changes.filter("op != 'T'").select(
        "record_id", "lsn", "op", is_live, *alias_columns(fields)
    )
    return (
        get_latest_records(records, ["record_id"], ["lsn", "op"])
        .filter("is_live")
        .select("record_id", *fields)
    )
