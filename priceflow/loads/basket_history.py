"""SCD Type 2 history of each category's name and parent, built from successive basket snapshots."""

from pyspark.sql import DataFrame

from priceflow.loads.store import Store
from priceflow.operators.history import scd2_merge_snapshots
from priceflow.operators.versions import get_latest_records
from priceflow.runtime import materialize
from priceflow.sources.feeds import decode_feed
from priceflow.sources.responses import INGESTION_ORDER, get_accepted_rows

SOURCE_CATEGORY_KEY = ("source_id", "category_code")


def sync_basket_history(store: Store) -> DataFrame:
    """Merge unprocessed snapshots into the stored history and return the result.

    The updated history and the processed snapshot IDs are committed atomically. This prevents an old
    snapshot from being merged twice, which would look like a reversion to an earlier name.
    """
    table_set = store.basket_history
    responses = store.inputs.responses("basket")
    history = None
    processed = None
    if (latest_version := table_set.latest()).in_use:
        history = table_set.read("history", latest_version)
        processed = table_set.read("merged", latest_version)
        responses = responses.join(processed, "response_id", "left_anti")

    decoded = materialize(decode_feed(store.inputs, "basket", responses), "baskets")
    snapshots = get_latest_records(
        get_accepted_rows(decoded), ["response_id", *SOURCE_CATEGORY_KEY], ["position"]
    )
    merged = scd2_merge_snapshots(
        history,
        snapshots,
        SOURCE_CATEGORY_KEY,
        ["category_name", "parent_code"],
        INGESTION_ORDER,
    )
    newly_processed = decoded.select("response_id", "reason")
    staged = table_set.stage(
        {
            "history": merged,
            "merged": (
                newly_processed
                if processed is None
                else processed.union(newly_processed)
            ),
        }
    )
    table_set.commit(staged)
    return staged.tables["history"]
