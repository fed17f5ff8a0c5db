"""Dashboard reports built only from published marts."""

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceflow.codes import HEADLINE
from priceflow.operators.matching import union_sources
from priceflow.reports import climate, inflation, shops
from priceflow.runtime import run_concurrently
from priceflow.sinks.publish import Release, publish_table
from priceflow.sinks.table_set import MissingTableError


class PublishedMarts(Release):
    """A single warehouse release. The `stations` lookup table is required only for the farming hub report."""

    def __init__(
        self, spark: SparkSession, path: str, stations: DataFrame | None = None
    ):
        super().__init__(spark, path)
        self.spark = spark
        self._stations = stations

    @property
    def stations(self) -> DataFrame:
        if self._stations is None:
            raise MissingTableError("weather_stations")
        return self._stations

    @property
    def named_inflation(self) -> DataFrame:
        category_names = self.table("basket_dimension").select(
            "version_id", "category_name"
        )
        return self.table("inflation_fact").join(category_names, "version_id", "left")

    @property
    def headline(self) -> DataFrame:
        return self.table("inflation_fact").filter(F.col("category_code") == HEADLINE)

    def series_history(
        self, index_name: str, category_code: str, region_id: int, limit: int = 12
    ) -> DataFrame:
        """Return a series' latest rows, newest first. The fact table is sorted by series, enabling data skipping."""
        series_key = {
            "index_name": index_name,
            "category_code": category_code,
            "region_id": region_id,
        }
        return inflation.series_history(self.named_inflation, series_key, limit)


REPORTS: dict[str, Callable[[PublishedMarts], DataFrame]] = {
    "sector_inflation": lambda marts: inflation.sector_inflation(marts.named_inflation),
    "seasonality_profile": lambda marts: inflation.seasonality_profile(
        marts.table("inflation_fact")
    ),
    "purchasing_power": lambda marts: inflation.purchasing_power(
        marts.headline, marts.table("survey_regions")
    ),
    "real_wage_history": lambda marts: inflation.real_wage_history(
        marts.table("wage_fact")
    ),
    "regional_comparison": lambda marts: inflation.regional_comparison(
        marts.headline, marts.table("survey_regions")
    ),
    "index_comparison": lambda marts: inflation.index_comparison(marts.headline),
    "inflation_momentum": lambda marts: inflation.inflation_momentum(
        marts.table("inflation_fact")
    ),
    "recent_history": lambda marts: inflation.recent_history(marts.named_inflation),
    "repricing_report": lambda marts: shops.repricing_report_from_mart(
        *map(
            marts.table,
            ("shop_repricing_mart", "product_price_history", "basket_dimension"),
        )
    ),
    "climate_coverage": lambda marts: climate.climate_coverage(
        *map(marts.table, ("climate_region_fact", "survey_regions"))
    ),
    "hub_last_closed_month": lambda marts: climate.get_last_closed_month(
        marts.table("climate_hub_fact"), marts.stations
    ),
    "food_inflation_vs_climate": lambda marts: climate.food_vs_climate(
        *map(marts.table, ("inflation_fact", "climate_region_fact"))
    ),
    "compare_climate_series": lambda marts: climate.build_default_series_comparison(
        *map(
            marts.table, ("climate_region_fact", "climate_hub_fact", "ocean_phase_fact")
        )
    ),
}


def write_reports(
    marts: PublishedMarts, output_dir: str, reports: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Publish the selected reports (all by default) to `<output_dir>/<name>` and return the published tables.

    All reports are planned before any is written, so a missing table leaves the existing reports unchanged.
    """
    if unknown := sorted(set(reports) - REPORTS.keys()):
        raise ValueError(f"unknown reports: {', '.join(unknown)}")
    report_dfs = run_concurrently(
        marts.spark,
        {name: partial(REPORTS[name], marts) for name in reports or REPORTS},
    )
    write_tasks = {
        name: partial(publish_table, df, name, output_dir)
        for name, df in report_dfs.items()
    }
    return run_concurrently(marts.spark, write_tasks)


def describe_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return each report's row count and, where present, its first and last `ref_month`."""

    def summarize(df: DataFrame) -> DataFrame:
        month_expr = "ref_month" if "ref_month" in df.columns else "date(null)"
        return df.selectExpr(
            "count(*) as row_count",
            f"min({month_expr}) as first_month",
            f"max({month_expr}) as last_month",
        )

    return union_sources(
        {name: summarize(df) for name, df in reports.items()}, "report_name"
    )
