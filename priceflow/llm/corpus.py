"""Helpers for reading the documents table and joining operator results back to its rows."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from priceflow.operators.skew import skew_join_aggregate
from priceflow.runtime import (
    estimate_input_bytes,
    materialize,
    prepare_session,
    create_scratch_dir,
    session_setting,
)

MAX_BROADCAST_BYTES = 8 * 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BUCKETS_CONF = "spark.sql.sources.bucketing.maxBuckets"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return prepare_session(spark).read.parquet(f"{folder}/{name}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("long")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Return a non-null join key that distinguishes rows even when their ids are null or duplicated.

    Only rows with the same id and text share a key.
    """
    return F.struct(doc_id().alias("id"), F.xxhash64(text_or_empty()).alias("tag"))


def salted_row_key() -> Column:
    """Return `row_key` salted with the partition id to avoid hot keys. Materialize it before use."""
    return F.struct(
        doc_id().alias("id"),
        F.xxhash64(text_or_empty(), F.spark_partition_id()).alias("tag"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def join_results(
    docs: DataFrame,
    key: Column,
    results_df: DataFrame,
    output: str,
    build_output: Callable[[Column], Column],
) -> DataFrame:
    """Left join `results_df` to the documents and add `output`, computed by `build_output` from the matched row.

    `results_df` must be unique on its `key` column. For unmatched documents, `build_output` receives null.
    """
    key_col = unique_column_name(docs, f"{output}_key")
    result_col = unique_column_name(docs, f"{output}_found")
    fields = [name for name in results_df.columns if name != "key"]
    lookup_df = results_df.select(
        F.col("key").alias(key_col), F.struct(*fields).alias(result_col)
    )
    joined_df = skew_join_aggregate(
        docs.withColumn(key_col, key), lookup_df, [key_col], "left"
    )
    return joined_df.withColumn(output, build_output(F.col(result_col))).drop(
        key_col, result_col
    )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a narrow lookup table (a few numbers per key) selected or aggregated from materialized steps.

    Such a lookup is no larger than its source tables, so it is broadcast if their files fit within
    `MAX_BROADCAST_BYTES`. Otherwise both sides are shuffled in a way that lets Spark split a hot key.
    """
    if estimate_input_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), key, how)
    return skew_join_aggregate(rows, lookup_df, [key], how)


def save_step(df: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result in the shared scratch directory and clean up its shuffle files.

    Downstream stages recover from the written table, so the shuffle files would only waste executor disk space.
    """
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df, label)


def materialize_bucketed(
    df: DataFrame, key: str, n_buckets: int, label: str
) -> DataFrame:
    """Materialize like `save_step`, but bucket by `key` so that later joins on it do not shuffle these rows.

    Spark only tracks bucketing for catalog tables. The catalog entry is dropped immediately; the files remain.
    """
    spark = df.sparkSession
    table_name = f"priceflow_{uuid.uuid4().hex}"
    n_buckets = min(n_buckets, int(spark.conf.get(_MAX_BUCKETS_CONF)))
    # The catalog rejects some column names that are valid in a DataFrame.
    safe_names = [f"c{i}" for i in range(len(df.columns))]
    bucket_col = safe_names[df.columns.index(key)]
    writer = (
        df.toDF(*safe_names)
        .repartition(n_buckets, bucket_col)
        .write.bucketBy(n_buckets, bucket_col)
    )
    try:
        with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
            writer.saveAsTable(
                table_name, "parquet", path=create_scratch_dir(spark, label)
            )
        return spark.table(table_name).toDF(*df.columns)
    finally:
        spark.sql(f"drop table if exists {table_name}")


def filter_deduplicated_rows(
    docs: DataFrame, mark_duplicates: Callable[..., DataFrame]
) -> DataFrame:
    """Return the rows that a deduplication operator marks as `kept`, with one row per distinct id and text.

    Filtering is done on keys. Texts are shuffled only if the keys with rows to drop are too many to broadcast.
    """
    key = unique_column_name(docs, "row_key")
    keyed_df = docs.withColumn(key, row_key())
    marked_df = mark_duplicates(
        keyed_df.select("doc_id", "text", key), output="verdict"
    )
    key_stats_df = marked_df.groupBy(key).agg(
        F.max("verdict.kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_keys_df = save_step(
        key_stats_df.filter("not kept or rows > 1"), "losing-keys"
    )
    deduped_df = join_lookup(keyed_df, duplicate_keys_df.select(key), key, "left_anti")
    retained_keys_df = duplicate_keys_df.filter("kept").select(key)
    if not retained_keys_df.isEmpty():
        deduped_df = deduped_df.union(
            join_lookup(keyed_df, retained_keys_df, key, "left_semi").dropDuplicates(
                [key]
            )
        )
    return deduped_df.drop(key)
