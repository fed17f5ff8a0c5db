"""Readers that map directories of raw files to the input tables used for fetched and uploaded data."""

import gzip
import math
import zlib
from collections.abc import Collection

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from priceflow.functions.columns import alias_columns
from priceflow.functions.parsing import parse_date
from priceflow.runtime import estimate_input_bytes

_PRICE_INDEX_FILENAME_PATTERN = r"/([+-]?\d+)-(\d{6})-(-?\d+)\.json\.gz$"
_REQUEST_PATH_PATTERN = r"/([^/]+)/id=(-?\d+)((?:,(?:subject|period|count|keys)=[^,=/]*)+)\.(?:json|html|txt)\.gz$"
_BODY_FORMATS = {"wage": "html", "ocean": "txt"}
_FILE_BYTES_PER_TASK = 4 * 2**20


def payload_path() -> Column:
    """Build an archived response's relative path: `<feed>/id=7,subject=A-B,period=2020,count=23.json.gz`.

    The path encodes the whole request. Values are URL-encoded, so they may contain any text. Nulls are omitted.
    """
    request_cols = {
        "id": F.col("response_id"),
        "subject": F.col("subject"),
        "period": F.col("asked_period"),
        "count": F.col("expected_count"),
        "keys": F.to_json("asked_keys"),
    }
    encoded_params = [
        F.concat(F.lit(f"{name}="), F.url_encode(value.cast("string")))
        for name, value in request_cols.items()
    ]
    extension = F.coalesce(
        *[
            F.when(F.col("feed") == feed, body_format)
            for feed, body_format in _BODY_FORMATS.items()
        ],
        F.lit("json"),
    )
    return F.format_string(
        "%s/%s.%s.gz", "feed", F.concat_ws(",", *encoded_params), extension
    )


def read_payloads(
    spark: SparkSession, folder: str, feeds: Collection[str], encoding: str = "utf-8"
) -> DataFrame:
    """Recursively read the given feeds' responses from gzip files that follow the `payload_path` layout.

    The modification time is used as `fetched_at`. Non-matching paths are ignored, and a file that cannot be
    decompressed or decoded has a null body. Spark skips zero-byte files.
    """
    feed, response_id, request_params = (
        F.regexp_extract("path", _REQUEST_PATH_PATTERN, group) for group in (1, 2, 3)
    )

    def extract_param(name: str) -> Column:
        return F.when(
            request_params.contains(f",{name}="),
            F.try_url_decode(F.regexp_extract(request_params, f",{name}=([^,]*)", 1)),
        )

    return _files_to_responses(
        _read_binary_files(spark, folder, "id=*.gz").where(feed.isin(*feeds)),
        encoding,
        response_id=response_id.try_cast("bigint"),
        feed=feed,
        subject=extract_param("subject"),
        asked_period=extract_param("period"),
        asked_keys=F.from_json(extract_param("keys"), "array<string>"),
        expected_count=extract_param("count").try_cast("int"),
    )


def read_price_index_files(
    spark: SparkSession, folder: str, encoding: str = "utf-8"
) -> DataFrame:
    """Like `read_payloads`, but for price index files named `<source>-<yyyyMM>-<response id>.json.gz`."""
    subject, period, response_id = (
        F.regexp_extract("path", _PRICE_INDEX_FILENAME_PATTERN, group)
        for group in (1, 2, 3)
    )
    is_valid_filename = (
        subject.try_cast("int").isNotNull() & parse_date(period, "yyyyMM").isNotNull()
    )
    return _files_to_responses(
        _read_binary_files(spark, folder, "*.json.gz").where(is_valid_filename),
        encoding,
        response_id=response_id.try_cast("bigint"),
        feed=F.lit("price_index"),
        subject=subject,
        asked_period=period,
    )


def _files_to_responses(
    files_df: DataFrame, encoding: str, **request_cols: Column
) -> DataFrame:
    # Spark's built-in gzip reader can only fail the job on a corrupt file or silently skip it.
    @F.pandas_udf(StringType())
    def decompress(contents: pd.Series) -> pd.Series:
        return contents.map(lambda content: _gunzip(content, encoding))

    compressed_df = files_df.where(
        request_cols["response_id"].isNotNull() & request_cols["subject"].isNotNull()
    ).select(
        *alias_columns(request_cols),
        F.col("path").alias("request_url"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(None).cast("int").alias("http_status"),
        F.col("content").alias("body"),
    )
    # Repartition to avoid skew: Spark sorts files by size, so one task would decompress and decode all the largest.
    return compressed_df.repartition(
        _estimate_partition_count(files_df), "request_url"
    ).withColumn("body", decompress("body"))


def _gunzip(content: bytes, encoding: str) -> str | None:
    try:
        return gzip.decompress(content).decode(encoding)
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None


def read_station_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of ZIP files into the `station_archives` schema."""
    return _read_binary_files(spark, folder, "*.[zZ][iI][pP]").select(
        F.xxhash64("path", "modificationTime", "length").alias("archive_id"),
        F.col("path").alias("archive_url"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("content").alias("zip_bytes"),
    )


def read_price_list_folder(
    spark: SparkSession,
    folder: str,
    supplier_name: str,
    region_id: int,
    is_demo: bool = False,
) -> DataFrame:
    """Read a directory of one supplier's UTF-8 CSV files into the `price_list_files` schema."""
    return _read_binary_files(spark, folder, "*.[cC][sS][vV]").select(
        F.xxhash64(F.lit(supplier_name), "path", "modificationTime", "length").alias(
            "file_id"
        ),
        F.lit(supplier_name).alias("supplier_name"),
        F.lit(region_id).cast("bigint").alias("region_id"),
        F.lit(is_demo).alias("is_demo"),
        F.col("modificationTime").alias("received_at"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("file_text"),
    )


def _read_binary_files(
    spark: SparkSession, folder: str, glob_pattern: str
) -> DataFrame:
    """Read and coalesce small files, as Spark's multi-megabyte file open cost would put only a few in each task."""
    files_df = spark.read.load(
        str(folder), "binaryFile", pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    return files_df.coalesce(_estimate_partition_count(files_df))


def _estimate_partition_count(files_df: DataFrame) -> int:
    return max(
        math.ceil(estimate_input_bytes(files_df) / _FILE_BYTES_PER_TASK),
        files_df.sparkSession.sparkContext.defaultParallelism,
    )
