"""Backfill the store from historical files and plan which periods to refetch."""

from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.codes import BASKET_VINTAGES
from priceflow.functions.dates import month_count, shift_month
from priceflow.functions.parsing import parse_date
from priceflow.loads.feeds import (
    ingest_responses,
    load_commodity_quotes,
    load_quarterly_accounts,
    load_series,
    load_stations,
)
from priceflow.loads.store import Store
from priceflow.operators.grids import find_missing_ranges, split_by_validity
from priceflow.operators.matching import null_safe_join, union_sources
from priceflow.runtime import materialize, run_concurrently
from priceflow.sources.feeds import COUNTRY, FX, OCEAN, POLICY_RATE, PRICE_INDEX, WAGE
from priceflow.sources.files import read_payloads, read_price_index_files
from priceflow.sources.responses import (
    INGESTION_ORDER,
    RESPONSE_METADATA_COLUMNS,
    get_accepted_rows,
    get_rejected_responses,
)
from priceflow.sources.statistics import decode_price_observations

# Loaders that return their full table, including row-level lineage columns.
FILE_FEEDS: dict[str, Callable[[Store], DataFrame]] = {
    "accounts": load_quarterly_accounts,
    "commodity": load_commodity_quotes,
    "station_list": load_stations,
    **{
        feed.name: partial(load_series, feed=feed)
        for feed in (FX, POLICY_RATE, COUNTRY, WAGE, OCEAN)
    },
}
_IMPORT_SUMMARY_SCHEMA = """feed string, series_key string, files bigint, rejected_files bigint, stored_rows bigint,
    last_ingested_at timestamp"""

# Lookback window: every run refetches the latest month and this many prior months to pick up revisions.
REVISION_MONTHS = 3


def backfill_price_index(store: Store, input_dir: str) -> DataFrame:
    """Import a directory of compressed price-index files and return a summary per source and month.

    The original requests are no longer available, so files are only validated for internal consistency.
    Rejected files are archived and quarantined like rejected responses.
    """
    source_id = F.col("subject").try_cast("int")
    files = materialize(read_price_index_files(store.spark, input_dir), "unpacked")
    decode = partial(decode_price_observations, check_request=False)
    decoded = ingest_responses(
        store,
        files,
        decode,
        lambda df: store.add_versions(PRICE_INDEX, get_accepted_rows(df)),
    )

    group_cols = ["source_id", "ref_month"]
    file_statuses = files.withColumnRenamed("fetched_at", "ingested_at").join(
        get_rejected_responses(decoded), list(RESPONSE_METADATA_COLUMNS), "left"
    )
    file_counts = file_statuses.groupBy(
        source_id.alias("source_id"),
        parse_date("asked_period", "yyyyMM").alias("ref_month"),
    ).agg(F.count("*").alias("files"), F.count("reason").alias("rejected_files"))
    row_stats = (
        store.index_observations.appended()
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_if(F.col("obs_value").isNull()).alias("marker_rows"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
    return file_counts.join(row_stats, group_cols, "left").fillna(
        0, ["stored_rows", "marker_rows"]
    )


def backfill_feeds(
    store: Store, input_dir: str, feeds: Collection[str] = ()
) -> DataFrame:
    """Import a directory of compressed responses as if freshly fetched and return a summary per feed and series.

    Defaults to all feeds in `FILE_FEEDS`. Feeds are imported concurrently, each by its own loader: payloads are
    archived, rejected and unreadable files are quarantined, and re-imports are idempotent. Stored rows are attributed
    to a series through their lineage. All station lists share one table, so they are reported as the series `all`.
    """
    selected_feeds = list(feeds or FILE_FEEDS)
    if unknown := sorted(set(selected_feeds) - FILE_FEEDS.keys()):
        raise ValueError(f"no file import for {', '.join(unknown)}")
    files = materialize(
        read_payloads(store.spark, input_dir, selected_feeds).sortWithinPartitions(
            "feed"
        ),
        "unpacked",
    )
    available_feeds = {feed for (feed,) in files.select("feed").distinct().collect()}
    if not available_feeds:
        return store.spark.createDataFrame([], _IMPORT_SUMMARY_SCHEMA)
    backfill_store = store.fed_with(files)
    tables = run_concurrently(
        store.spark,
        {feed: partial(FILE_FEEDS[feed], backfill_store) for feed in available_feeds},
    )

    delivery_key = ["feed", *INGESTION_ORDER]
    series_key = (
        F.when(F.col("feed") == "station_list", "all")
        .otherwise(F.col("subject"))
        .alias("series_key")
    )
    file_metadata = files.withColumnRenamed("fetched_at", "ingested_at").select(
        *RESPONSE_METADATA_COLUMNS, series_key
    )
    accepted = store.loaded_responses.read()
    lineage = union_sources(
        {feed: df.select(*INGESTION_ORDER) for feed, df in tables.items()}, "feed"
    )
    row_counts = lineage.groupBy(*delivery_key).agg(F.count("*").alias("stored_rows"))
    file_statuses = null_safe_join(
        file_metadata,
        accepted.select(
            *RESPONSE_METADATA_COLUMNS, F.lit(1).alias("loaded")
        ).distinct(),
        RESPONSE_METADATA_COLUMNS,
        "left",
    )
    return (
        file_statuses.join(row_counts, delivery_key, "left")
        .groupBy("feed", "series_key")
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.col("loaded").isNull()).alias("rejected_files"),
            F.coalesce(F.sum("stored_rows"), F.lit(0)).alias("stored_rows"),
            F.max(F.when(F.col("stored_rows") > 0, F.col("ingested_at"))).alias(
                "last_ingested_at"
            ),
        )
    )


def plan_refetch(observations: DataFrame, as_of: date) -> DataFrame:
    """Return the month ranges of the broad index to refetch per region, split by basket vintage.

    Starting at a region's first stored month, a month is included if it is missing or within the revision window.
    """
    latest_month = shift_month(as_of, -1)
    revision_start = shift_month(latest_month, -REVISION_MONTHS)
    stored_months = (
        observations.filter(
            F.col("source_id").isin(*[source_id for source_id, _, _ in BASKET_VINTAGES])
        )
        .groupBy("region_id")
        .agg(F.collect_set("ref_month").alias("months"))
    )
    # Add the month before a region's first as a sentinel, so that its first missing range has a lower bound.
    finalized_months = F.array_append(
        F.filter("months", lambda month: month < revision_start),
        F.add_months(F.array_min("months"), -1),
    )
    refetch_ranges = find_missing_ranges(
        stored_months.select(
            "region_id", F.explode(finalized_months).alias("ref_month")
        ),
        ["region_id"],
        until=F.lit(latest_month),
    )
    return split_by_validity(refetch_ranges, BASKET_VINTAGES, "source_id").select(
        "region_id",
        "source_id",
        "first_month",
        "last_month",
        month_count("first_month", "last_month").alias("month_count"),
    )
