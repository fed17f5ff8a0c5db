"""Data profiling for the stored source tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceflow.functions.dates import month_count
from priceflow.plans.inflation import CELL_KEY
from priceflow.sources.statistics import GDP_SECTOR_COUNT

# A sketch retains 2^14 hashes: counts are exact up to that size, with about 0.8% error above it.
SKETCH_BITS = 14

_SKETCH_COLUMNS = {
    "approx_regions": ("region_id",),
    "approx_series": ("region_id", "variable_id", "category_id"),
    "approx_cells": ("ref_month", "region_id", "variable_id", "category_id"),
}


def profile_observations(observations: DataFrame) -> DataFrame:
    """Profile each source's date range, missing months, revisions, missing-value markers and volume anomalies.

    A month is a volume anomaly if any region's cell count differs from that region's most frequent count.
    """
    cells = observations.groupBy(*CELL_KEY).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("obs_value").isNull()).alias("markers"),
    )
    region_keys = ["source_id", "region_id"]
    modal_cell_count = F.max(F.struct("times_seen", "cells")).over(
        Window.partitionBy(*region_keys)
    )["cells"]
    region_months = (
        cells.groupBy(*region_keys, "ref_month")
        .agg(
            F.count("*").alias("cells"),
            F.sum("rows").alias("rows"),
            F.sum("markers").alias("markers"),
        )
        .repartition(*region_keys)
        .withColumn(
            "times_seen", F.count("*").over(Window.partitionBy(*region_keys, "cells"))
        )
        .withColumn("is_unusual", F.col("cells") != modal_cell_count)
    )
    source_stats = region_months.groupBy("source_id").agg(
        F.min("ref_month").alias("first_month"),
        F.max("ref_month").alias("last_month"),
        F.count_distinct("ref_month").alias("month_count"),
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.sum("cells")).alias("revision_rows"),
        F.sum("markers").alias("marker_rows"),
        F.count_distinct("region_id").alias("region_count"),
        F.count_distinct(F.when(F.col("is_unusual"), F.col("ref_month"))).alias(
            "off_volume_months"
        ),
    )
    category_counts = observations.groupBy("source_id").agg(
        F.count_distinct("category_id").alias("category_count")
    )
    missing_months = (
        month_count("first_month", "last_month") - F.col("month_count")
    ).alias("missing_months")
    return source_stats.join(category_counts, "source_id").select(
        *(
            "source_id",
            "first_month",
            "last_month",
            "month_count",
            missing_months,
            "row_count",
            "revision_rows",
        ),
        *("marker_rows", "region_count", "category_count", "off_volume_months"),
    )


def estimate_distinct(observations: DataFrame) -> DataFrame:
    """Estimate distinct regions, series and cells per source, by year and across `all` years.

    The table is scanned once and only sketches are shuffled; the overall estimates merge the yearly sketches.
    A theta sketch depends only on the set of values, so revisions and row order do not affect it.
    """
    yearly_sketches = observations.groupBy(
        "source_id", F.year("ref_month").alias("year")
    ).agg(
        F.count("*").alias("rows"),
        *[
            F.theta_sketch_agg(F.xxhash64(*key), SKETCH_BITS).alias(name)
            for name, key in _SKETCH_COLUMNS.items()
        ],
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(name)
        for name in _SKETCH_COLUMNS
    ]
    return (
        yearly_sketches.withColumn(
            "year_label",
            F.explode(F.array(F.format_string("%04d", "year"), F.lit("all"))),
        )
        .groupBy("source_id", "year_label")
        .agg(F.sum("rows").alias("row_count"), *estimates)
    )


def profile_accounts(accounts: DataFrame) -> DataFrame:
    """Profile each region's GDP date range, missing and incomplete quarters, revisions and missing-value markers."""
    quarter_stats = accounts.groupBy("region_id", "quarter_start").agg(
        F.count("*").alias("rows"),
        F.count_distinct("sector_code").alias("sectors"),
        F.count_if(F.col("amount").isNull()).alias("markers"),
    )
    first = F.min("quarter_start")
    last = F.max("quarter_start")
    return quarter_stats.groupBy("region_id").agg(
        first.alias("first_quarter"),
        last.alias("last_quarter"),
        F.count("*").alias("quarter_count"),
        (F.ceil(month_count(first, last) / 3) - F.count("*")).alias("missing_quarters"),
        F.count_if(F.col("sectors") != GDP_SECTOR_COUNT).alias("uneven_quarters"),
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.sum("sectors")).alias("revision_rows"),
        F.sum("markers").alias("marker_rows"),
    )


def profile_commodities(quotes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Profile the date range and unobserved or non-positive quotes of every catalog commodity, even if not loaded."""
    quote_stats = quotes.groupBy("symbol").agg(
        F.min("quote_date").alias("first_date"),
        F.max("quote_date").alias("last_date"),
        F.count("*").alias("row_count"),
        F.count_if(~F.col("is_observed")).alias("unobserved_rows"),
        F.count_if(F.col("price") <= 0).alias("non_positive_rows"),
    )
    return (
        catalog.select("symbol", "frequency")
        .join(quote_stats, "symbol", "left")
        .fillna(0)
    )
