"""Definitions of the target tables that loads write to, and their keys."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from priceflow.operators.versions import first_version
from priceflow.sinks.append import MAX_FOLDERS, AppendTable
from priceflow.sinks.keyed import KeyedTable, partition_by_hash, partition_by_month
from priceflow.sinks.table_set import TableSet
from priceflow.sources.change_log import CHANGE_KEY, RECORD_KEY
from priceflow.sources.feeds import (
    COMMODITY_QUOTES,
    PRICE_INDEX,
    SERIES_FEEDS,
    VersionedFeed,
)
from priceflow.sources.inputs import Inputs
from priceflow.sources.responses import INGESTION_ORDER, RESPONSE_METADATA_COLUMNS
from priceflow.sources.weather import DAILY_MEASURES

BODY_KEY = ("feed", "body_hash")
CATEGORY_KEY = (
    "source_id",
    "category_id",
    "category_code",
    "category_name",
    "parent_code",
)
STATION_DAY_KEY = ("station_id", "obs_date", *DAILY_MEASURES)

# Number of hash buckets for a new table whose keys have no natural order. Defaults to one per core.
BUCKETS_CONF_KEY = "spark.priceflow.buckets"


def observation_table(
    spark: SparkSession,
    store_dir: str,
    baseline: DataFrame | None = None,
    max_folders: int = MAX_FOLDERS,
) -> AppendTable:
    """Return a store's price-index observations table, with separate files per source, sorted by month."""
    path = f"{store_dir}/{PRICE_INDEX.table}"
    return AppendTable(
        spark,
        path,
        PRICE_INDEX.key,
        ["source_id", "ref_month"],
        ["source_id"],
        baseline,
        max_folders,
    )


def change_log_table(spark: SparkSession, store_dir: str) -> AppendTable:
    """Return a store's change data capture (CDC) log table for shops."""
    return AppendTable(spark, f"{store_dir}/shop_changes", CHANGE_KEY, prune_by=["lsn"])


def erased_records_table(spark: SparkSession, store_dir: str) -> AppendTable:
    """Return the table of record IDs that were erased from the CDC log and must not be re-ingested."""
    return AppendTable(spark, f"{store_dir}/erased_records", RECORD_KEY)


class Store:
    """A directory of landed tables.

    Observations, categories and station days use the input tables of the same name, if present, as a
    baseline: the store holds only the rows loaded since, and reads return the union of both.

    By default each distinct value is stored once, so after a revision from A to B and back to A, the latest
    row is still B. With `keep_returns`, every change from the previous version is stored instead.
    """

    def __init__(self, inputs: Inputs, folder: str, keep_returns: bool = False):
        self.inputs = inputs
        self.spark = inputs.spark
        self.folder = str(folder)
        self._keep_returns = keep_returns

    def fed_with(self, responses: DataFrame) -> "Store":
        """Return a store on the same directory whose loads read `responses` instead of the input responses."""
        inputs = replace(
            self.inputs, given={**self.inputs.given, "source_responses": responses}
        )
        return Store(inputs, self.folder, self._keep_returns)

    def table(self, name: str) -> DataFrame:
        """Read a landed table by name, falling back to the input directory for lookups that no load writes."""
        if name in SERIES_FEEDS:
            return self.series(SERIES_FEEDS[name]).read()
        if name in (
            "index_observations",
            "basket_categories",
            "station_days",
            COMMODITY_QUOTES,
        ):
            return getattr(self, name).read()
        if name == "shop_changes" and self.has_captured_changes():
            return change_log_table(self.spark, self.folder).read()
        return self.inputs.table(name)

    def has_captured_changes(self) -> bool:
        return change_log_table(self.spark, self.folder).exists()

    def series(self, feed: VersionedFeed) -> AppendTable:
        if feed is PRICE_INDEX:
            return self.index_observations
        return self._append(feed.table, feed.key, prune_by=[feed.period])

    def add_versions(self, feed: VersionedFeed, df: DataFrame) -> None:
        """Append a feed's new versions, each with the lineage of the first response that contained it."""
        if self._keep_returns:
            self.series(feed).append_changes(df, feed.values, INGESTION_ORDER)
        else:
            self.series(feed).append_new_versions(
                first_version(df, feed.key, INGESTION_ORDER)
            )

    @property
    def index_observations(self) -> AppendTable:
        return observation_table(
            self.spark, self.folder, self._opening("index_observations")
        )

    @property
    def inflation_monthly(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/inflation_monthly",
            partition_by_month("ref_month"),
        )

    @property
    def basket_categories(self) -> AppendTable:
        return self._continue("basket_categories", CATEGORY_KEY)

    @property
    def station_days(self) -> AppendTable:
        return self._continue(
            "station_days",
            [*STATION_DAY_KEY, "hours_recorded", "is_official"],
            prune_by=["obs_date"],
        )

    @property
    def commodity_quotes(self) -> KeyedTable:
        return self._hashed(COMMODITY_QUOTES, "symbol")

    @property
    def stations(self) -> KeyedTable:
        return self._hashed("stations", "station_id")

    @property
    def station_versions(self) -> AppendTable:
        return self._append("station_versions", ["station_id", "response_id"])

    @property
    def daily_readings(self) -> KeyedTable:
        """Daily readings, partitioned by month because each delivery covers a few recent days for many stations."""
        return KeyedTable(
            self.spark, f"{self.folder}/daily_readings", partition_by_month("obs_date")
        )

    @property
    def bodies(self) -> AppendTable:
        """Deduplicated response payloads, both valid and invalid."""
        return self._append("bodies", BODY_KEY)

    @property
    def deliveries(self) -> AppendTable:
        """One metadata row for each response that included a payload."""
        return self._append("deliveries", [*BODY_KEY, *INGESTION_ORDER])

    @property
    def loaded_responses(self) -> AppendTable:
        return self._append("loaded_responses", RESPONSE_METADATA_COLUMNS)

    @property
    def quarantine(self) -> AppendTable:
        """Rejected responses and their rejection reasons."""
        return self._append("quarantine", [*RESPONSE_METADATA_COLUMNS, "reason"])

    @property
    def station_files(self) -> AppendTable:
        """Valid hourly station files, deduplicated by content hash."""
        return self._append("station_files", ["text_hash"])

    @property
    def rejected_members(self) -> AppendTable:
        return self._append("rejected_members", ["archive_id", "member_name", "reason"])

    @property
    def loaded_packages(self) -> AppendTable:
        return self._append("loaded_packages", ["fingerprint"])

    @property
    def basket_history(self) -> TableSet:
        return TableSet(self.spark, f"{self.folder}/basket_history")

    @property
    def wholesale(self) -> TableSet:
        """Supplier prices. They are confidential, so `table` does not expose them to the marts."""
        return TableSet(self.spark, f"{self.folder}/wholesale")

    def _append(self, name: str, key: Sequence[str], **table_options) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/{name}", key, **table_options)

    def _continue(self, name: str, key: Sequence[str], **table_options) -> AppendTable:
        return self._append(name, key, opening=self._opening(name), **table_options)

    def _opening(self, name: str) -> DataFrame | None:
        return self.inputs.table(name) if self.inputs.has(name) else None

    def _hashed(self, name: str, key: str) -> KeyedTable:
        num_buckets = int(
            self.spark.conf.get(BUCKETS_CONF_KEY, None)
            or self.spark.sparkContext.defaultParallelism
        )
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", partition_by_hash(key, num_buckets)
        )
