"""Ingest fetched responses: validate them, archive payloads, quarantine rejects and write accepted rows."""

import logging
from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.functions.text import trim_whitespace
from priceflow.loads.store import BODY_KEY, CATEGORY_KEY, STATION_DAY_KEY, Store
from priceflow.operators.matching import null_safe_join
from priceflow.operators.ranking import add_global_row_number
from priceflow.operators.sequences import keep_changes
from priceflow.operators.versions import first_version
from priceflow.runtime import materialize, run_concurrently
from priceflow.sources.feeds import ACCOUNTS, PRICE_INDEX, VersionedFeed, decode_feed
from priceflow.sources.markets import select_current_series
from priceflow.sources.responses import (
    INGESTION_ORDER,
    RESPONSE_METADATA_COLUMNS,
    get_accepted_rows,
    get_rejected_responses,
)
from priceflow.sources.statistics import UNPUBLISHED
from priceflow.sources.weather import (
    DAILY_MEASURES,
    STATION_NUMERIC_FIELDS,
    STATION_STRING_FIELDS,
)

log = logging.getLogger(__name__)

# Station-day lineage: official readings come from an archive member, provisional ones from a weather model response.
STATION_DAY_LINEAGE = {
    "hours_recorded": "int",
    "archive_id": "bigint",
    "member_name": "string",
    "response_id": "bigint",
    "grid_latitude": "double",
    "grid_longitude": "double",
}

_FETCH_COLUMNS = ("response_id", "feed", "subject", "asked_period", "fetched_at")


def archive_payloads(store: Store, responses: DataFrame) -> None:
    """Archive new payloads, keyed by feed and SHA-256 hash, and record every delivery.

    Identical payloads are deduplicated before the shuffle, keeping the earliest delivery.
    """
    deliveries = responses.filter("body is not null").select(
        "feed",
        F.sha2("body", 256).alias("body_hash"),
        F.octet_length("body").cast("bigint").alias("size_bytes"),
        "response_id",
        "request_url",
        "http_status",
        F.col("fetched_at").alias("ingested_at"),
        "body",
    )
    unique_payloads = first_version(deliveries, BODY_KEY, INGESTION_ORDER)
    delivery_counts = deliveries.groupBy(*BODY_KEY, *INGESTION_ORDER).agg(
        F.count("*").alias("deliveries")
    )
    writes = {
        "bodies": partial(store.bodies.append_new_versions, unique_payloads),
        "deliveries": partial(store.deliveries.append_new_versions, delivery_counts),
    }
    run_concurrently(store.spark, writes)


def read_archived_payloads(store: Store) -> DataFrame:
    """Return every archived payload with its total number of `deliveries` across all loads."""
    delivery_counts = (
        store.deliveries.read()
        .groupBy(*BODY_KEY)
        .agg(F.sum("deliveries").alias("deliveries"))
    )
    return null_safe_join(store.bodies.read(), delivery_counts, BODY_KEY, "left")


def ingest_responses(
    store: Store,
    responses: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    write: Callable[[DataFrame], object],
) -> DataFrame:
    """Validate and store the responses that have not been loaded yet, and return them decoded.

    Payloads are archived, rejected responses are quarantined and `write` stores the rows. Each step is
    idempotent, and accepted responses are only marked as loaded once all three succeed. Rejected responses
    are retried on every run, since a lookup table or validation rule may have changed.
    """
    loaded_table = store.loaded_responses
    if loaded_table.exists():
        already_loaded = loaded_table.read().withColumnRenamed(
            "ingested_at", "fetched_at"
        )
        responses = null_safe_join(
            responses, already_loaded, _FETCH_COLUMNS, "left_anti"
        )
    decoded = materialize(decode(responses), "decoded")
    writes = {
        "rows": lambda: write(decoded),
        "bodies": lambda: archive_payloads(store, responses),
        "quarantine": lambda: store.quarantine.append_new_versions(
            get_rejected_responses(decoded)
        ),
    }
    run_concurrently(store.spark, writes)
    loaded_table.append(
        decoded.filter("reason is null").select(*RESPONSE_METADATA_COLUMNS)
    )
    return decoded


def _ingest_feed(
    store: Store,
    feed: str,
    write: Callable[[DataFrame], object],
    responses: DataFrame | None = None,
) -> DataFrame:
    feed_responses = store.inputs.responses(feed) if responses is None else responses
    return ingest_responses(
        store, feed_responses, partial(decode_feed, store.inputs, feed), write
    )


def _filter_by_requested_period(
    responses: DataFrame, first_period: str | None, last_period: str | None
) -> DataFrame:
    """Filter to an inclusive period range. Periods are formatted largest unit first, so they compare as strings."""
    if first_period:
        responses = responses.filter(F.col("asked_period") >= first_period)
    return (
        responses.filter(F.col("asked_period") <= last_period)
        if last_period
        else responses
    )


def load_series(store: Store, feed: VersionedFeed) -> DataFrame:
    """Append a feed's new and revised values to its table, and return the table."""
    _ingest_feed(
        store,
        feed.name,
        lambda decoded: store.add_versions(feed, get_accepted_rows(decoded)),
    )
    return store.series(feed).read()


def load_price_index(
    store: Store,
    sources: Collection[int] = (),
    first_month: date | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Append new and revised price-index values, and return the rows appended across all loads.

    All sources and months are loaded by default. Unpublished months are logged and do not fail the load.
    """
    first_period, last_period = (
        month and f"{month:%Y%m}" for month in (first_month, last_month)
    )
    responses = _filter_by_requested_period(
        store.inputs.responses(PRICE_INDEX.name), first_period, last_period
    )
    if sources:
        responses = responses.filter(F.col("subject").try_cast("int").isin(*sources))

    def write(decoded: DataFrame) -> None:
        store.add_versions(PRICE_INDEX, get_accepted_rows(decoded))

    validated = _ingest_feed(store, PRICE_INDEX.name, write, responses)
    unpublished = (
        validated.filter(F.col("reason") == UNPUBLISHED)
        .select("source_id", "asked_period")
        .distinct()
    )
    for source_id, period in sorted(unpublished.collect()):
        log.info("source %s had not published %s when it was asked", source_id, period)
    return store.index_observations.appended()


def load_quarterly_accounts(
    store: Store, first_year: int | None = None, last_year: int | None = None
) -> DataFrame:
    """Append new and revised GDP figures, enriched from the sector lookup, and return the table."""
    first_period, last_period = (year and str(year) for year in (first_year, last_year))
    sectors = store.inputs.table("gdp_sectors")

    def write(decoded: DataFrame) -> None:
        enriched = get_accepted_rows(decoded).join(sectors, "sector_code", "left")
        detail_cols = [
            "amount",
            "sector_name",
            "sector_group",
            "is_core",
            "response_id",
            "ingested_at",
        ]
        store.add_versions(ACCOUNTS, enriched.select(*ACCOUNTS.key, *detail_cols))

    _ingest_feed(
        store,
        ACCOUNTS.name,
        write,
        _filter_by_requested_period(
            store.inputs.responses(ACCOUNTS.name), first_period, last_period
        ),
    )
    return store.series(ACCOUNTS).read()


def load_basket_metadata(store: Store) -> DataFrame:
    """Append new, renamed and reparented categories, and return the rows appended across all loads."""
    table = store.basket_categories

    def write(decoded: DataFrame) -> None:
        categories = get_accepted_rows(decoded).select(
            *CATEGORY_KEY, "category_level", *INGESTION_ORDER
        )
        versions = first_version(categories, CATEGORY_KEY, INGESTION_ORDER)
        table.append_new_versions(
            versions, category_name=trim_whitespace("category_name")
        )

    _ingest_feed(store, "basket", write)
    return table.appended()


def load_commodity_quotes(store: Store) -> DataFrame:
    """Overwrite each symbol's series if a newer, valid series differs from it, and return the table."""
    table = store.commodity_quotes

    def write(decoded: DataFrame) -> None:
        updated_series = select_current_series(
            decoded, table.read() if table.exists() else None
        )
        table.replace_groups(
            get_accepted_rows(updated_series), updated_series.select("symbol")
        )

    _ingest_feed(store, "commodity", write)
    return table.read().select(
        "symbol",
        "quote_date",
        "price",
        "is_observed",
        "quote_unit",
        "response_id",
        "ingested_at",
    )


def load_station_catalog(store: Store) -> DataFrame:
    """Load station lists and return the latest attributes of each station."""
    return load_stations(store).select(
        *STATION_STRING_FIELDS,
        *STATION_NUMERIC_FIELDS,
        F.col("ingested_at").alias("updated_at"),
    )


def load_stations(store: Store) -> DataFrame:
    """Append station changes to the history table, then upsert and return the current stations."""
    history_table = store.station_versions
    current_table = store.stations
    tracked_cols = [*STATION_STRING_FIELDS, *STATION_NUMERIC_FIELDS]

    def write(decoded: DataFrame) -> None:
        incoming = get_accepted_rows(decoded)
        all_versions = (
            incoming.unionByName(history_table.read()).distinct()
            if history_table.exists()
            else incoming
        )
        history_table.append_new_versions(
            keep_changes(all_versions, ["station_id"], INGESTION_ORDER, tracked_cols)
        )
        current_table.upsert(incoming, ["station_id"], INGESTION_ORDER)

    _ingest_feed(store, "station_list", write)
    return current_table.read()


def load_daily_readings(store: Store) -> DataFrame:
    """Upsert the latest reading for each station and day, and return the table."""
    table = store.daily_readings
    key_cols = ["station_id", "obs_date"]
    order_cols = [*INGESTION_ORDER, "precedence"]
    _ingest_feed(
        store,
        "station_daily",
        lambda decoded: table.upsert(get_accepted_rows(decoded), key_cols, order_cols),
    )
    return table.read().select(
        *STATION_DAY_KEY, F.col("ingested_at").alias("updated_at")
    )


def load_provisional_weather(store: Store) -> DataFrame:
    """Append new and revised weather model readings, and return the provisional rows appended across all loads."""

    def write(decoded: DataFrame) -> None:
        append_station_days(
            store,
            first_version(get_accepted_rows(decoded), STATION_DAY_KEY, INGESTION_ORDER),
            is_official=False,
        )

    _ingest_feed(store, "grid_weather", write)
    provisional = store.station_days.appended().filter("not is_official")
    return provisional.select(
        *STATION_DAY_KEY,
        "grid_latitude",
        "grid_longitude",
        "response_id",
        "ingested_at",
    )


def append_station_days(store: Store, readings: DataFrame, is_official: bool) -> None:
    """Append the daily readings that are not already stored with the same `is_official` flag.

    New IDs are greater than all stored IDs and increase with ingestion time. Official readings get even IDs and
    provisional readings get odd IDs, so the two loads can run concurrently without collisions.
    """
    table = store.station_days
    max_id = (table.exists() and table.read().agg(F.max("reading_id")).first()[0]) or 0
    lineage_cols = [
        name if name in readings.columns else F.lit(None).cast(data_type).alias(name)
        for name, data_type in STATION_DAY_LINEAGE.items()
    ]
    source_cols = [
        name
        for name in ("archive_id", "member_name", "response_id")
        if name in readings.columns
    ]
    order_cols = ["ingested_at", *source_cols, *STATION_DAY_KEY]
    numbered = add_global_row_number(materialize(readings, "station-days"), order_cols)
    rows = numbered.select(
        (
            F.col("position").cast("bigint") * 2
            + max_id // 2 * 2
            + (0 if is_official else 1)
        ).alias("reading_id"),
        "station_id",
        "obs_date",
        *[F.col(name).cast("double") for name in DAILY_MEASURES],
        F.lit(is_official).alias("is_official"),
        "ingested_at",
        *lineage_cols,
    )
    table.append_new_versions(
        rows, hours_recorded=F.when(F.col("is_official"), F.col("hours_recorded"))
    )
