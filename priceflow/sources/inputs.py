"""The input tables and their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceflow.paths import SharedPath
from priceflow.runtime import prepare_session, spread
from priceflow.settings import Settings

SCHEMAS = {
    "index_observations": """
        source_id int, ref_month date, territory_level int, region_id bigint, variable_id int,
        category_id bigint, unit_code int, obs_value decimal(28,13), raw_value string,
        response_id bigint, ingested_at timestamp""",
    "basket_categories": """
        source_id int, category_id bigint, category_code string, category_name string,
        parent_code string, category_level string, ingested_at timestamp""",
    "survey_regions": "region_id bigint, region_name string, region_kind string, state_codes array<string>",
    "source_responses": """
        response_id bigint, feed string, subject string, asked_period string, asked_keys array<string>,
        expected_count int, request_url string, fetched_at timestamp, http_status int,
        content_type string, body string""",
    "commodity_catalog": """
        symbol string, commodity_name string, commodity_group string, quote_unit string,
        frequency string, min_rows int""",
    "gdp_sectors": "sector_code string, sector_name string, sector_group string, is_core boolean",
    "shop_changes": """
        lsn bigint, commit_lsn bigint, txn_id bigint, table_name string, op string, record_id bigint,
        before_image string, after_image string, committed_at timestamp""",
    "price_list_files": """
        file_id bigint, supplier_name string, region_id bigint, is_demo boolean,
        received_at timestamp, file_text string""",
    "price_requests": """
        request_id bigint, requested_at timestamp, state_code string, search_text string,
        item_code string, current_price decimal(12,2)""",
    "station_days": """
        reading_id bigint, station_id string, obs_date date, temp_min double, temp_max double,
        temp_mean double, rain_mm double, humidity_mean double, humidity_min double,
        hours_recorded int, is_official boolean, ingested_at timestamp""",
    "station_archives": """
        archive_id bigint, archive_url string, modified_at timestamp, size_bytes bigint,
        fetched_at timestamp, zip_bytes binary""",
    "weather_stations": """
        station_id string, region_id bigint, hub_name string, item_codes array<string>,
        state_code string, latitude double, longitude double""",
}


@dataclass(frozen=True)
class Inputs:
    """A run's settings and input folder, which has one `<name>.parquet` file or directory per table.

    DataFrames in `given` override the corresponding tables in the folder.
    """

    spark: SparkSession
    folder: str
    settings: Settings
    given: Mapping[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        prepare_session(self.spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return name in self.given or SharedPath(self.spark, self.path(name)).exists()

    def table(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def responses(self, feed: str) -> DataFrame:
        """Return one feed's fetched responses, partitioned for parsing."""
        return spread(self.table("source_responses").filter(F.col("feed") == feed))

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream."""
        # With the default maxFileAge, the stream would skip a file that arrives with a timestamp over a week old.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # The streaming file source rejects a path to a single file, but accepts a glob that matches only that file.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")
