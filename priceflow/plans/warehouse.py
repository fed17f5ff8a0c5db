"""Dependency graph of the warehouse's fact and dimension tables."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.codes import BROAD, HEADLINE
from priceflow.loads.store import Store
from priceflow.plans import climate, economy, inflation, markets, repricing, shops
from priceflow.runtime import materialize, spread
from priceflow.sources.change_log import pseudonymize_changes
from priceflow.sources.feeds import (
    ACCOUNTS,
    COMMODITY_QUOTES,
    COUNTRY,
    FX,
    OCEAN,
    POLICY_RATE,
    WAGE,
    source_table,
)
from priceflow.sources.inputs import Inputs
from priceflow.tables import Tables, table


class Warehouse(Tables):
    """All tables for a single run, each planned on first access.

    Sources are read from a populated `store` if provided, or decoded from the input directory on
    demand. Tables stay lazy to allow predicate pushdown and column pruning, until a consumer that
    needs to read one more than once materializes it with `kept`.
    """

    def __init__(self, inputs: Inputs, store: Store | None = None):
        super().__init__(inputs.spark)
        self.inputs = inputs
        self.settings = inputs.settings
        self._store = store
        self._decoded: dict[str, DataFrame] = {}

    def source(self, name: str) -> DataFrame:
        if name in self._decoded:
            return self._decoded[name]
        return (
            self._store.table(name) if self._store else source_table(self.inputs, name)
        )

    def keep_sources(self, *names: str) -> None:
        """Decode and materialize feeds for reuse. No-op with a store, whose feeds are already decoded."""

        def materialize_source(name: str) -> DataFrame:
            return materialize(self.source(name), name)

        if not self._store:
            self._decoded |= zip(
                names,
                self.together(*[partial(materialize_source, name) for name in names]),
            )

    @table
    def survey_regions(self) -> DataFrame:
        return self.source("survey_regions")

    @table
    def month_calendar(self) -> DataFrame:
        return inflation.month_calendar(self.source("index_observations"))

    @table
    def current_observations(self) -> DataFrame:
        cells = inflation.get_latest_cells(self.source("index_observations"))
        return inflation.enrich_cells(cells, self.source("basket_categories"))

    @table
    def coded_observations(self) -> DataFrame:
        return inflation.resolve_codes(
            self.source("index_observations"), self.source("basket_categories")
        )

    @table
    def inflation_monthly(self) -> DataFrame:
        return inflation.inflation_monthly(self.coded_observations)

    @table
    def monthly_changes(self) -> DataFrame:
        """Monthly percentage changes, which need only a quarter of the observations to compute."""
        if self.is_kept("inflation_monthly"):
            return self.inflation_monthly
        return materialize(
            inflation.splice_sources(self.coded_observations, ["change_pct"]),
            "monthly_changes",
        )

    @table
    def headline(self) -> DataFrame:
        return self._some_series(lambda df: df.filter(f"category_code = '{HEADLINE}'"))

    @table
    def national_headline(self) -> DataFrame:
        return self._some_series(inflation.national_headline)

    def _some_series(
        self, series_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if self.is_kept("inflation_monthly"):
            return series_filter(self.inflation_monthly)
        return inflation.inflation_monthly(series_filter(self.coded_observations))

    @table
    def basket_dimension(self) -> DataFrame:
        monthly = self.kept("inflation_monthly")
        return inflation.basket_dimension(
            monthly, self.source("basket_categories"), self.settings.time_zone
        )

    @table
    def named_inflation(self) -> DataFrame:
        """Monthly inflation with each category's point-in-time version, level and name."""
        return inflation.with_basket_version(
            self.kept("inflation_monthly"), self.kept("basket_dimension")
        )

    @table
    def latest_sectors(self) -> DataFrame:
        """Broad-index headline and sector rows for the latest national headline month, as in `named_inflation`."""
        categories = self.source("basket_categories").filter(
            "category_level in ('headline', 'group')"
        )
        codes = categories.select("category_code").union(
            self.spark.sql(f"select '{HEADLINE}'")
        )
        observations = self._broad_observations().join(
            codes, "category_code", "left_semi"
        )
        national = inflation.splice_sources(
            inflation.national_headline(self.coded_observations)
        )
        coverage, (month,) = self.together(
            lambda: self._coverage(observations), national.agg(F.max("ref_month")).first
        )
        return self._named_month(observations, coverage, month)

    @table
    def latest_broad_month(self) -> DataFrame:
        """All categories of the broad index for its latest month, as in `named_inflation`."""
        coverage = self._coverage(self._broad_observations())
        return self._named_month(
            self._broad_observations(),
            coverage,
            coverage.agg(F.max("last_month")).first()[0],
        )

    def _broad_observations(self) -> DataFrame:
        return self.coded_observations.filter(F.col("index_name") == BROAD)

    @staticmethod
    def _coverage(observations: DataFrame) -> DataFrame:
        return materialize(
            inflation.source_coverage(inflation.splice_sources(observations)),
            "coverage",
        )

    def _named_month(
        self, observations: DataFrame, coverage: DataFrame, month: date | None
    ) -> DataFrame:
        versions = inflation.build_basket_versions(
            coverage, self.source("basket_categories"), self.settings.time_zone
        )
        return inflation.get_labelled_month(observations, versions, month)

    @table
    def inflation_fact(self) -> DataFrame:
        return inflation.inflation_fact(
            self.kept("inflation_monthly"), self.kept("basket_dimension")
        )

    @table
    def change_log(self) -> DataFrame:
        return spread(self.source("shop_changes"))

    @table
    def captured_changes(self) -> DataFrame:
        """The pseudonymized change log, read from the store if captured, otherwise derived from the raw log."""
        if self._store and self._store.has_captured_changes():
            return self.change_log
        return pseudonymize_changes(self.change_log, self.settings.secret)

    @table
    def product_instants(self) -> DataFrame:
        return shops.product_instants(shops.extract_product_events(self.change_log))

    @table
    def product_timeline(self) -> DataFrame:
        return shops.product_timeline(self.kept("product_instants"))

    @table
    def product_price_history(self) -> DataFrame:
        return shops.product_price_history(self.kept("product_instants"))

    @table
    def shop_regions(self) -> DataFrame:
        return shops.get_current_shops(self.source("shop_changes"))

    @table
    def hashed_shops(self) -> DataFrame:
        return shops.get_current_shops(
            self.source("shop_changes"), self.settings.secret
        )

    @table
    def product_month_state(self) -> DataFrame:
        sales = shops.monthly_sales(self.change_log)
        snapshots = self._month_ends("hashed_shops")
        return shops.product_month_state(
            snapshots, self.product_price_history, sales, self.settings.time_zone
        )

    @table
    def repricing(self) -> DataFrame:
        """The repricing fact together with each month's shop and item."""
        return self._repriced("shop_regions")

    @table
    def repricing_fact(self) -> DataFrame:
        return self.repricing.select(*repricing.FACT_COLUMNS)

    @table
    def shop_repricing(self) -> DataFrame:
        return self._with_sales(self.repricing).drop("tax_hash", "price_change_pct")

    @table
    def shop_repricing_mart(self) -> DataFrame:
        """Like `shop_repricing`, with the tax hash as each shop's lookup key. Hashing a raw log requires the secret."""
        return self._with_sales(self._repriced("hashed_shops"))

    @table
    def product_sales(self) -> DataFrame:
        """Month-end snapshots inner-joined to reported sales."""
        return self._month_ends("shop_regions").join(
            shops.monthly_sales(self.change_log), list(shops.PRODUCT_MONTH_KEY)
        )

    @table
    def repriced_sales(self) -> DataFrame:
        """Monthly repricing rows left-joined to reported sales."""
        return self.repricing.join(
            shops.monthly_sales(self.change_log), list(shops.PRODUCT_MONTH_KEY), "left"
        )

    def _repriced(self, shop_table: str) -> DataFrame:
        snapshots, changes = self.together(
            lambda: self._month_ends(shop_table), lambda: self.monthly_changes
        )
        return repricing.repricing(snapshots, changes)

    def _with_sales(self, repriced: DataFrame) -> DataFrame:
        sales = shops.monthly_sales(self.change_log)
        return repricing.build_repricing_mart(
            repriced, self.product_price_history, sales, self.settings.time_zone
        )

    def _month_ends(self, shop_table: str) -> DataFrame:
        # Spark's skew join optimization splits a large shop's partition only if the other side is a plain scan.
        events, shop_dim = self.keep("product_instants", shop_table)
        return shops.build_month_end_snapshots(
            events, shop_dim, self.settings.current_month, self.settings.time_zone
        )

    @table
    def commodity_fact(self) -> DataFrame:
        return markets.commodity_fact(self.source(COMMODITY_QUOTES))

    @table
    def fx_monthly(self) -> DataFrame:
        return markets.fx_monthly(self.source(FX.table))

    @table
    def policy_rate_monthly(self) -> DataFrame:
        return markets.policy_rate_monthly(self.source(POLICY_RATE.table))

    @table
    def macro_fact(self) -> DataFrame:
        return markets.macro_fact(
            self.fx_monthly,
            self.policy_rate_monthly,
            self.national_headline,
            self.settings.as_of,
        )

    @table
    def gdp_fact(self) -> DataFrame:
        return economy.gdp_fact(
            self.source(ACCOUNTS.table), self.settings.current_month
        )

    @table
    def country_gdp_fact(self) -> DataFrame:
        return economy.country_gdp_fact(self.source(COUNTRY.table))

    @table
    def wage_fact(self) -> DataFrame:
        return economy.wage_fact(
            self.source(WAGE.table), self.kept("national_headline")
        )

    @table
    def ocean_phase_fact(self) -> DataFrame:
        return climate.ocean_phase_fact(self.source(OCEAN.table), self.settings.as_of)

    @table
    def weather_daily(self) -> DataFrame:
        return climate.weather_daily(self.source("station_days"))

    @table
    def station_months(self) -> DataFrame:
        return climate.station_month_climate(self.source("station_days"))

    @table
    def station_climate(self) -> DataFrame:
        """Monthly station climate with anomalies and drought index."""
        return climate.with_drought_index(climate.with_anomalies(self.station_months))

    @table
    def climate_region_fact(self) -> DataFrame:
        return climate.climate_region_fact(
            self.station_climate, self.source("weather_stations")
        )

    @table
    def climate_hub_fact(self) -> DataFrame:
        return climate.climate_hub_fact(
            self.station_climate, self.source("weather_stations")
        )
