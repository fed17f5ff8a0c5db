"""Row image parsing and pseudonymization for the shop database's change data capture (CDC) log."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.functions.columns import evaluate_once
from priceflow.functions.documents import canonical_json, parse_json_strict
from priceflow.functions.privacy import pseudonymize
from priceflow.operators.matching import union_sources

SHOP_TABLES = ("shop", "product", "price_change", "cost_change", "monthly_sale")
# Snapshot row, insert, update, delete and truncate.
OPERATIONS = ("r", "I", "U", "D", "T")

RECORD_KEY = ("table_name", "record_id")
CHANGE_KEY = ("lsn", "table_name", "op", "record_id")
LOG_COLUMNS = (
    *CHANGE_KEY,
    "commit_lsn",
    "txn_id",
    "before_image",
    "after_image",
    "committed_at",
)

# Placeholder in an after image for a large, unchanged value that the database did not resend.
UNCHANGED = "__unchanged__"
# An allow-list, so that columns added to the shop table later are excluded by default.
PUBLIC_SHOP_FIELDS = ("id", "region_id", "group_code", "created_at")


def parse_row_images(log_df: DataFrame) -> DataFrame:
    """Parse the row images into `before` and `after` map columns, filling in unchanged values.

    An image that is not a JSON object, or that has duplicate keys, becomes null.
    """

    def parse_image(image_col: str) -> Column:
        return evaluate_once(
            parse_json_strict(image_col, "map<string, string>"),
            lambda parsed: F.when(
                F.size(F.array_distinct(F.map_keys(parsed))) == F.size(parsed), parsed
            ),
        )

    after = F.transform_values(
        parse_image("after_image"),
        lambda name, value: F.when(
            value == UNCHANGED, F.try_element_at("before", name)
        ).otherwise(value),
    )
    return log_df.withColumn("before", parse_image("before_image")).withColumn(
        "after", after
    )


def pseudonymize_changes(log_df: DataFrame, secret: str) -> DataFrame:
    """Prepare the log for storage: canonicalize row images and replace shops' personal data with a keyed hash.

    Only the few changes to the shop table are sent to Python for hashing. All others stay in the JVM.
    """
    is_shop = F.col("table_name").eqNullSafe("shop")
    image_cols = ("before", "after")

    def redact_image(image_col: str) -> Column:
        public_fields = F.map_filter(
            image_col, lambda name, _: name.isin(*PUBLIC_SHOP_FIELDS)
        )
        hashed_fields = F.map_filter(
            F.create_map(F.lit("tax_hash"), f"{image_col}_hash"),
            lambda _, value: value.isNotNull(),
        )
        return F.map_concat(public_fields, hashed_fields)

    changes_df = parse_row_images(log_df)
    shop_changes_df = (
        changes_df.filter(is_shop)
        .withColumns(
            {
                f"{image_col}_hash": pseudonymize(F.col(image_col)["tax_id"], secret)
                for image_col in image_cols
            }
        )
        .withColumns({image_col: redact_image(image_col) for image_col in image_cols})
    )
    redacted_df = changes_df.filter(~is_shop).union(
        shop_changes_df.select(*changes_df.columns)
    )
    return redacted_df.withColumns(
        {
            f"{image_col}_image": canonical_json(F.col(image_col))
            for image_col in image_cols
        }
    ).select(*LOG_COLUMNS)


def snapshot_to_changes(
    tables: Mapping[str, DataFrame], lsn: int, snapshot_time: datetime
) -> DataFrame:
    """Convert existing rows to snapshot events at the given LSN. Each table must have an `id` column."""

    def to_events(df: DataFrame) -> DataFrame:
        formatted_values = [_format_log_value(name, dtype) for name, dtype in df.dtypes]
        image = F.to_json(
            F.map_from_arrays(F.lit(df.columns), F.array(*formatted_values))
        )
        return df.select(
            F.col("id").try_cast("bigint").alias("record_id"),
            image.alias("after_image"),
        )

    snapshot_lsn = F.lit(lsn).cast("bigint")
    constant_cols = {
        "lsn": snapshot_lsn,
        "commit_lsn": snapshot_lsn,
        "txn_id": F.lit(0).cast("bigint"),
        "op": F.lit("r"),
        "before_image": F.lit(None).cast("string"),
        "committed_at": F.lit(snapshot_time),
    }
    events_df = union_sources(
        {name: to_events(df) for name, df in tables.items()}, "table_name"
    )
    return events_df.withColumns(constant_cols).select(*LOG_COLUMNS)


def _format_log_value(col_name: str, dtype: str) -> Column:
    """Format a column as a change log string. Timestamps are in UTC with an explicit offset."""
    if dtype != "timestamp":
        return F.col(col_name).cast("string")
    utc_timestamp = F.expr(
        f"timestampadd(microsecond, unix_micros(`{col_name}`), timestamp_ntz '1970-01-01')"
    )
    return F.concat(utc_timestamp.cast("string"), F.lit("+00"))
