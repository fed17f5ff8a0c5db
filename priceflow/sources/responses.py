"""Shared helpers for response decoders.

A decoder parses each response body into an array of typed `records` and validates it without
exploding it. Validation therefore needs no shuffle, and one invalid record rejects the whole response
before any of its rows are emitted. Decoded responses have these columns:

    response_id, feed, subject, asked_period, ingested_at   response metadata
    reason                                                  rejection reason; null if accepted
    records                                                 parsed records
    any other column                                        values shared by all of the records
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.functions.columns import (
    first_matching_key,
    alias_columns,
    explode_non_null,
)

INGESTION_ORDER = ("ingested_at", "response_id")
MALFORMED = "malformed"
RESPONSE_METADATA_COLUMNS = (
    "response_id",
    "feed",
    "subject",
    "asked_period",
    "ingested_at",
)


def validate(
    parsed_df: DataFrame, rejection_rules: Mapping[str, Column], **shared_cols: Column
) -> DataFrame:
    """Set each parsed response's `reason` to the name of the first rejection rule that evaluates to true or null."""
    reason = first_matching_key(
        {
            name: ~condition.eqNullSafe(False)
            for name, condition in rejection_rules.items()
        }
    )
    renamed_df = parsed_df.withColumnRenamed("fetched_at", "ingested_at")
    return renamed_df.select(
        *RESPONSE_METADATA_COLUMNS,
        reason.alias("reason"),
        "records",
        *alias_columns(shared_cols)
    )


def get_accepted_rows(decoded_df: DataFrame) -> DataFrame:
    """Explode the records of accepted responses into rows, each with its response ID and ingestion time."""
    shared_cols = [
        name
        for name in decoded_df.columns
        if name not in (*RESPONSE_METADATA_COLUMNS, "reason", "records")
    ]
    # Avoid a filter here: predicate pushdown would repeat the parsing once for every rule.
    accepted_records = F.when(F.col("reason").isNull(), F.col("records"))
    return decoded_df.select(
        *shared_cols, F.inline(accepted_records), "response_id", "ingested_at"
    )


def get_rejected_responses(decoded_df: DataFrame) -> DataFrame:
    """Return the rejected responses with their rejection reasons."""
    return decoded_df.select(
        *RESPONSE_METADATA_COLUMNS, explode_non_null("reason").alias("reason")
    )
