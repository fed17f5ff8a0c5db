"""Compact the small files written by daily incremental loads to keep reads fast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceflow.functions.dates import truncate_to_month, utc_date
from priceflow.loads.store import observation_table
from priceflow.operators.matching import null_safe_join
from priceflow.operators.skew import colocate
from priceflow.sinks.append import ROWS_PER_FILE


def compact_observations(
    spark: SparkSession, store_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact a store's observations into a few files per source, sorted by month, and return control totals.

    Every version keeps its lineage, and incremental consumers resume where they left off. Readers switch atomically,
    so an interrupted run leaves them on the old files. An already compacted store is not rewritten.
    """
    table = observation_table(spark, store_dir)
    table.compact(rows_per_file)
    return _compute_control_totals(table.appended())


def _compute_control_totals(observations: DataFrame) -> DataFrame:
    """Return control totals per source and load month, with the file count for each source."""
    files_by_source = (
        observations.select("source_id", F.input_file_name())
        .distinct()
        .groupBy("source_id")
    )
    group_cols = ["source_id", "load_month"]
    cell_cols = ["ref_month", "region_id", "variable_id", "category_id"]
    with_load_month = observations.withColumn(
        "load_month", truncate_to_month(utc_date("ingested_at"))
    )
    # Compute the two distinct counts separately; a single aggregation would expand every row threefold.
    grouped_cells = (
        colocate(
            with_load_month.select(*group_cols, *cell_cols), [*group_cols, *cell_cols]
        )
        .distinct()
        .groupBy(*group_cols)
    )
    response_totals = with_load_month.groupBy(*group_cols, "response_id").agg(
        F.count("*").alias("rows"),
        F.sum("obs_value").alias("total"),
        F.max("ingested_at").alias("last"),
    )
    totals = response_totals.groupBy(*group_cols).agg(
        F.sum("rows").alias("row_count"),
        F.count("response_id").alias("response_count"),
        F.sum("total").alias("value_sum"),
        F.max("last").alias("last_ingested_at"),
    )
    return (
        null_safe_join(
            totals,
            grouped_cells.agg(F.count("*").alias("cell_count")),
            group_cols,
            "inner",
        )
        .join(files_by_source.agg(F.count("*").alias("source_files")), "source_id")
        .select(
            *group_cols,
            "row_count",
            "cell_count",
            "response_count",
            "value_sum",
            "last_ingested_at",
            "source_files"
        )
    )
