"""Erase closed shops and their products, prices, costs and sales from the stored change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceflow.loads.store import change_log_table, erased_records_table
from priceflow.operators.resample import last_non_null
from priceflow.runtime import materialize
from priceflow.sources.change_log import RECORD_KEY, SHOP_TABLES, parse_row_images
from priceflow.streaming.price_history import ProductTables


def erase_closed_shops(spark: SparkSession, store_dir: str) -> list[str]:
    """Delete closed shops' records from a store's change log and, if present, its product history.

    The erased record IDs are persisted first as tombstones. They prevent a CDC replay from reinserting the changes
    and allow an interrupted run to resume. Run this only while no capture is writing to the store.

    Returns the superseded directories. They are no longer referenced but are never deleted automatically, so
    the erasure is complete only after the caller removes them.
    """
    change_log = change_log_table(spark, store_dir)
    tombstones = erased_records_table(spark, store_dir)
    tombstones.append_new_versions(find_closed_shop_records(change_log.read()))
    change_log.remove(tombstones.read())
    product_ids = (
        tombstones.read()
        .filter("table_name = 'product'")
        .selectExpr("record_id as product_id")
    )
    return change_log.unused_folders() + ProductTables(spark, store_dir).forget(
        product_ids
    )


def find_closed_shop_records(change_log: DataFrame) -> DataFrame:
    """Return the keys of shops whose latest change is a delete, and of their products, prices, costs and sales.

    A record's parent is the latest non-null foreign key in its changes. Truncates do not count as closures.
    """
    table_name = F.col("table_name")
    row_image = F.when(F.col("op") == "D", F.col("before")).otherwise(F.col("after"))
    owner_id = row_image[
        F.when(table_name == "product", "shop_id").otherwise("product_id")
    ].try_cast("bigint")
    changes = parse_row_images(
        change_log.filter(
            table_name.isin(*SHOP_TABLES) & F.col("record_id").isNotNull()
        )
    )
    sort_key = F.struct("lsn", "op")
    latest_state_df = (
        changes.select(*RECORD_KEY, "lsn", "op", owner_id.alias("owner_id"))
        .groupBy(*RECORD_KEY)
        .agg(
            F.max(sort_key)["op"].alias("last_op"),
            last_non_null("owner_id", sort_key).alias("owner_id"),
        )
    )
    records = materialize(latest_state_df, "record-owners")

    def get_child_keys(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
        return child_df.join(
            parent_df.selectExpr("record_id as owner_id"), "owner_id", "left_semi"
        ).select(*RECORD_KEY)

    closed_shop_keys = records.filter("table_name = 'shop' and last_op = 'D'").select(
        *RECORD_KEY
    )
    product_keys = get_child_keys(
        records.filter(table_name == "product"), closed_shop_keys
    )
    return closed_shop_keys.union(product_keys).union(
        get_child_keys(
            records.filter(~table_name.isin("shop", "product")), product_keys
        )
    )
