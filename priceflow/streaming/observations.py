"""Maintain the latest value of each price-index cell from a stream of observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from priceflow.plans.inflation import CELL_KEY, enrich_cells
from priceflow.sinks.keyed import KeyedTable, partition_by_month
from priceflow.sources.responses import INGESTION_ORDER
from priceflow.streaming.batches import each_batch

_VERSION_COLUMNS = (*INGESTION_ORDER, "obs_value", "raw_value")
_MONTH_FIRST_KEY = ("ref_month", *[name for name in CELL_KEY if name != "ref_month"])


class CurrentObservationsStream:
    """Maintains a table of each cell's latest version and version count, regardless of arrival order.

    The table is partitioned by month because a batch covers a few months across all series.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self._path = f"{store_dir}/current_observations"
        self._cells = KeyedTable(spark, self._path, partition_by_month("ref_month"))

    def read(self, categories: DataFrame) -> DataFrame:
        """Return the table enriched with the current category codes."""
        return enrich_cells(self._cells.read(), categories)

    def apply(self, observations: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Its ID is stored with the data to skip replays, which would double-count versions."""
        last_batch_id = self._cells.progress()
        if last_batch_id is None or batch_id > last_batch_id:
            versions = observations.select(
                *CELL_KEY,
                *_VERSION_COLUMNS,
                F.lit(1).cast("bigint").alias("version_count"),
            )
            self._cells.merge(
                versions, _merge_versions, progress=batch_id, key=_MONTH_FIRST_KEY
            )

    def start(
        self, observations: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. The checkpoint lives in the table directory because stored batch IDs depend on it."""
        return each_batch(
            observations, self.apply, f"{self._path}/_progress", trigger_interval
        )


def _merge_versions(versions: DataFrame) -> DataFrame:
    latest_df = versions.groupBy(*_MONTH_FIRST_KEY).agg(
        F.max(F.struct(*_VERSION_COLUMNS)).alias("newest"),
        F.sum("version_count").alias("version_count"),
    )
    return latest_df.select(*CELL_KEY, "newest.*", "version_count")
