"""Test backfilling from archived files. All response bodies, including corrupt ones, are synthetic."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from priceflow.loads.backfill import backfill_feeds
from priceflow.runtime import session_setting
from priceflow.sources.files import payload_path, read_payloads
from priceflow.sources.inputs import SCHEMAS
from tests.building import make_response
from tests.comparing import assert_same_rows, collect_column, collect_records

REQUEST_COLUMNS = [
    "response_id",
    "feed",
    "subject",
    "asked_period",
    "asked_keys",
    "expected_count",
    "fetched_at",
    "body",
]


@pytest.fixture
def save(frame, tmp_path):
    """Return a function that writes responses as gzip files under `tmp_path / "old"` and returns their paths."""

    def write_responses(responses):
        relative_paths = collect_column(
            frame(SCHEMAS["source_responses"], responses).select(
                payload_path().alias("name")
            ),
            "name",
        )
        paths = [tmp_path / "old" / relative_path for relative_path in relative_paths]
        for path, response in zip(paths, responses):
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(gzip.compress(response["body"].encode()))
            os.utime(path, (0, response["fetched_at"].timestamp()))
        return paths

    return write_responses


def test_payload_path_round_trips_requests_with_special_characters(
    spark, frame, save, tmp_path
):
    responses = [
        make_response(
            "fx", "A-B/c,d=e %2F+*:.json.gz", "[]", asked_period="", expected_count=-3
        ),
        make_response(
            "wage",
            "_São",
            "<p>é</p>",
            asked_period="2020-01",
            asked_keys=["a,b", None, ""],
        ),
        make_response("ocean", "", "") | {"response_id": -5},
    ]
    save([*responses, make_response("basket", "7060", "{}")])
    (tmp_path / "old" / "fx" / "id=notes.json.gz").write_bytes(b"other")
    payloads_df = read_payloads(spark, tmp_path / "old", ["fx", "wage", "ocean"])
    assert_same_rows(
        payloads_df.select(*REQUEST_COLUMNS),
        frame(SCHEMAS["source_responses"], responses).select(*REQUEST_COLUMNS),
    )


def test_backfill_validates_files_as_responses_and_is_idempotent(
    store, deliver, save, tmp_path
):
    def make_commodity_response(*days):
        data = [{"date": f"2026-01-0{day}", "value": "1"} for day in days]
        return make_response(
            "commodity",
            "WTI-OIL",
            {"name": "Oil", "interval": "daily", "unit": "usd", "data": data},
        )

    stations = [{"estacao_id": "A", "nome": "Hill", "estado": "ZA"}]
    station_responses = [
        make_response("station_list", name, stations, expected_count=count)
        for name, count in (("n", 1), ("s", 9))
    ]
    commodity_responses = [
        make_commodity_response(1, 2, 3),
        make_commodity_response(4, 5),
        make_commodity_response(6),
    ]
    *_, corrupt_path = save(station_responses + commodity_responses)
    corrupt_path.write_bytes(corrupt_path.read_bytes()[:-9])
    deliver(
        commodity_catalog=[{"symbol": "WTI-OIL", "frequency": "daily", "min_rows": 1}]
    )

    assert collect_column(
        backfill_feeds(store, tmp_path / "old", ["station_list"]), "series_key"
    ) == ["all"]
    assert backfill_feeds(store, tmp_path / "old", ["fx"]).isEmpty()
    for _ in range(2):
        assert [
            tuple(row.values())
            for row in collect_records(
                backfill_feeds(store, tmp_path / "old").orderBy("feed")
            )
        ] == [
            ("commodity", "WTI-OIL", 3, 1, 2, commodity_responses[1]["fetched_at"]),
            ("station_list", "all", 2, 1, 1, station_responses[0]["fetched_at"]),
        ]
        assert (store.bodies.read().count(), store.quarantine.read().count()) == (3, 2)
    with pytest.raises(ValueError, match="basket"):
        backfill_feeds(store, tmp_path / "old", ["basket"])


def test_small_files_are_read_into_at_most_one_partition_per_core(
    spark, save, tmp_path
):
    num_cores = spark.sparkContext.defaultParallelism
    save([make_response("fx", f"market {i}", "[]") for i in range(40 * num_cores)])
    with session_setting(spark, "spark.sql.files.openCostInBytes", "64m"):
        payloads_df = read_payloads(spark, tmp_path / "old", ["fx"])
        assert (
            payloads_df.rdd.getNumPartitions() <= num_cores
            and payloads_df.count() == 40 * num_cores
        )


def test_large_files_are_spread_across_partitions(spark, save, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    sizes = [4000] * 30 + [1] * 30 * (num_cores - 1)
    save([make_response("fx", "A-B", os.urandom(size).hex()) for size in sizes])
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "2m"):
        payloads_df = read_payloads(spark, str(tmp_path / "old"), ["fx"]).withColumn(
            "task", F.spark_partition_id()
        )
        large_file_partitions = [
            partition_id
            for partition_id, body in payloads_df.select("task", "body").collect()
            if len(body) > 2
        ]
    assert (
        len(large_file_partitions) == 30
        and len(set(large_file_partitions)) > num_cores // 2
    )
