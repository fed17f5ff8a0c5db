"""Incrementally maintain the SCD Type 2 product dimension from the CDC stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from priceflow.operators.versions import first_version
from priceflow.plans.shops import (
    deduplicate_events,
    extract_product_events,
    product_instants,
    product_price_history,
)
from priceflow.runtime import materialize, run_concurrently
from priceflow.sinks.keyed import KeyedTable, partition_by_id_range
from priceflow.sources.change_log import RECORD_KEY
from priceflow.streaming.batches import each_batch
from priceflow.streaming.capture import ChangeCapture

PRODUCTS_PER_PARTITION = 500
# Index partitions span more IDs: price and cost records far outnumber products, and each entry is a few bytes.
_RECORDS_PER_PRODUCT = 100


class PriceHistoryStream:
    """Captures the change log and maintains a dimension equivalent to a full rebuild from that log.

    A late event splits an existing version and renumbers later ones, so each affected product is rebuilt from
    its full event history. Parsed events are stored alongside the log and, like the dimension, partitioned by
    product, so a batch reads only the partitions of the products it affects.

    Deduplication keeps a record's earliest event, and a late arrival may reference a different product than the
    event it supersedes. An index from price and cost records to products finds the old product without a full scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        secret: str,
        products_per_partition: int = PRODUCTS_PER_PARTITION,
    ):
        self._capture = ChangeCapture(spark, store_dir, secret)
        self._tables = ProductTables(spark, store_dir, products_per_partition)
        self._progress_dir = f"{store_dir}/progress/price_history"

    def read(self) -> DataFrame:
        return self._tables.dimension.read()

    def apply(self, changes: DataFrame) -> None:
        """Append a micro-batch to the log and merge all unprocessed loads into the dimension.

        These may also include the initial snapshot or a batch appended just before an interruption.
        """
        self._capture.append(changes)
        last_merged_load = self._tables.owners.progress() or 0
        latest_load = self._capture.log.last_load()
        if latest_load > last_merged_load:
            self._tables.merge(
                extract_product_events(
                    self._capture.log.appended(last_merged_load, latest_load)
                ),
                progress=latest_load,
            )

    def start(
        self, changes: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from the store's checkpoint."""
        return each_batch(
            changes,
            lambda batch_df, _: self.apply(batch_df),
            self._progress_dir,
            trigger_interval,
        )


class ProductTables:
    """Tables derived from the log: deduplicated events, the dimension and the record-to-product index (`owners`)."""

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        products_per_partition: int = PRODUCTS_PER_PARTITION,
    ):
        product_partitioning = partition_by_id_range(
            "product_id", products_per_partition
        )
        record_partitioning = partition_by_id_range(
            "record_id", products_per_partition * _RECORDS_PER_PRODUCT
        )
        self._spark = spark
        self.events = KeyedTable(
            spark, f"{store_dir}/product_events", product_partitioning
        )
        self.dimension = KeyedTable(
            spark, f"{store_dir}/product_price_history", product_partitioning
        )
        self.owners = KeyedTable(
            spark, f"{store_dir}/record_owners", record_partitioning
        )

    def merge(self, events: DataFrame, progress: int) -> None:
        """Merge new events. The index is committed last, with `progress`, so a retry rebuilds the same products."""
        events = materialize(events, "new-events")
        index_entries = events.filter("table_name != 'product'").select(
            *RECORD_KEY, "lsn", "op", "product_id"
        )
        product_ids = events.select("product_id")
        if self.owners.exists():
            product_ids = product_ids.union(
                self.owners.read_groups(index_entries.select(*RECORD_KEY)).select(
                    "product_id"
                )
            )
        product_ids = materialize(product_ids.distinct(), "touched-products")
        if self.events.exists():
            events = events.unionByName(self.events.read_groups(product_ids))

        def rebuild_dimension() -> None:
            merged_events = materialize(product_instants(events), "product_instants")
            self.dimension.replace_groups(
                product_price_history(merged_events), product_ids
            )

        write_events = partial(
            self.events.replace_groups, deduplicate_events(events), product_ids
        )
        run_concurrently(
            self._spark, {"events": write_events, "dimension": rebuild_dimension}
        )
        self.owners.merge(
            index_entries,
            partial(first_version, keys=RECORD_KEY, order=["lsn", "op"]),
            progress,
        )

    def forget(self, product_ids: DataFrame) -> list[str]:
        """Delete products from the event and dimension tables, and return the unreferenced directories."""
        existing_tables = [
            table for table in (self.events, self.dimension) if table.exists()
        ]
        for table in existing_tables:
            matched_df = table.read_groups(product_ids)
            table.replace_groups(
                matched_df.limit(0),
                materialize(matched_df.select("product_id").distinct(), "forgotten"),
            )
        return [path for table in existing_tables for path in table.unused_folders()]
