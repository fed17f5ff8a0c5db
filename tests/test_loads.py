import gzip
import json
import logging
import os
from decimal import Decimal

import pytest

from priceflow.definitions import list_definition_names, sql_definition
from priceflow.functions.dates import shift_month
from priceflow.loads import feeds
from priceflow.loads.backfill import backfill_price_index
from priceflow.loads.basket_history import sync_basket_history
from priceflow.loads.queries import rejected_responses
from priceflow.plans import inflation
from priceflow.plans.increment import refresh_inflation, update_monthly_table
from priceflow.plans.queries import refresh_inflation_increment
from priceflow.plans.warehouse import Warehouse
from priceflow.sources.feeds import DECODERS
from tests import brute_force
from tests.building import (
    utc_timestamp,
    make_category,
    month,
    make_observation,
    make_price_cells,
    make_price_response,
    read_table,
    make_response,
)
from tests.comparing import (
    assert_same_rows,
    collect_column,
    get_input_files,
    open_duckdb,
    query_arrow,
    collect_records,
    unreadable,
)


def test_price_index_load_appends_revisions_and_is_idempotent(store, deliver, caplog):
    responses = [
        make_price_response(make_price_cells("202610", value))
        for value in ("0.5", "0.6", "0.5")
    ]
    deliver(
        index_observations=[make_observation(month("2026-10"), Decimal("0.5"))],
        source_responses=[
            *responses,
            make_price_response([], "202611"),
            make_price_response("<html>Busy</html>"),
        ],
    )
    with caplog.at_level(logging.INFO, "priceflow"):
        initial_rows = collect_records(feeds.load_price_index(store))
    assert sorted(row["raw_value"] for row in initial_rows) == ["0.5"] * 3 + ["0.6"] * 4
    assert {row["response_id"] for row in initial_rows} == {
        responses[0]["response_id"],
        responses[1]["response_id"],
    }
    assert "had not published 202611" in caplog.text

    assert_same_rows(feeds.load_price_index(store), initial_rows)
    assert sorted(collect_column(store.quarantine.read(), "reason")) == [
        "malformed",
        "unpublished",
    ]
    assert sorted(
        collect_column(feeds.read_archived_payloads(store), "deliveries")
    ) == [1, 1, 1, 2]


def test_payload_delivery_count_accumulates_across_loads(store, deliver):
    for batch in (
        [make_response("fx", "USD", "[]")],
        [make_response("fx", "USD", "[]")],
        [],
    ):
        deliver(source_responses=batch)
        feeds.archive_payloads(store, store.inputs.table("source_responses"))
    assert collect_column(feeds.read_archived_payloads(store), "deliveries") == [2]


def test_rejected_responses_produce_no_ingested_rows(spark, data_dir):
    connection = open_duckdb(data_dir)
    rejected = collect_records(rejected_responses(spark, data_dir))
    assert {row["feed"] for row in rejected} == DECODERS.keys()
    for name in list_definition_names():
        if (
            name.startswith("ingest_")
            and "response_id"
            in (ingested := query_arrow(connection, sql_definition(name))).column_names
        ):
            assert set(collect_column(ingested, "response_id")).isdisjoint(
                collect_column(rejected, "response_id")
            )


def test_price_index_load_filters_by_source_and_month_range(store, deliver):
    deliver(
        source_responses=[
            make_price_response(make_price_cells(period), period)
            for period in ("202608", "202609", "202610")
        ]
    )
    assert feeds.load_price_index(store, sources=[7063]).isEmpty()
    loaded_df = feeds.load_price_index(
        store, [7060], month("2026-09"), month("2026-09")
    )
    assert set(collect_column(loaded_df, "ref_month")) == {month("2026-09")}


def test_commodity_series_is_overwritten_only_by_valid_changed_data(store, deliver):
    def make_series_response(symbol, *days):
        data = [{"date": f"2026-01-0{day}", "value": "1"} for day in days]
        return make_response(
            "commodity",
            symbol,
            {"name": symbol, "interval": "daily", "unit": "usd", "data": data},
        )

    gas_response = make_series_response("GAS", 1)
    catalog = [
        {"symbol": symbol, "frequency": "daily", "min_rows": 1}
        for symbol in ("OIL", "GAS")
    ]
    deliver(
        commodity_catalog=catalog,
        source_responses=[make_series_response("OIL", 1, 2), gas_response],
    )
    initial_files = feeds.load_commodity_quotes(store).inputFiles()

    deliver(
        source_responses=[make_series_response("OIL"), make_series_response("GAS", 1)]
    )
    assert sorted(feeds.load_commodity_quotes(store).inputFiles()) == sorted(
        initial_files
    )

    oil_response = make_series_response("OIL", 3)
    deliver(source_responses=[oil_response])
    stored_quotes = {
        (row["symbol"], row["quote_date"].day, row["response_id"])
        for row in collect_records(feeds.load_commodity_quotes(store))
    }
    assert stored_quotes == {
        ("OIL", 3, oil_response["response_id"]),
        ("GAS", 1, gas_response["response_id"]),
    }


def test_station_load_records_each_change_once_and_retains_unlisted_stations(
    store, deliver
):
    def make_station_list(**names):
        entries = [
            {"estacao_id": station_id, "nome": name, "estado": "ZA"}
            for station_id, name in names.items()
        ]
        return make_response(
            "station_list", "net", entries, expected_count=len(entries)
        )

    deliver(
        source_responses=[
            make_station_list(A="Hill", B="Lake"),
            make_station_list(A="Hill"),
            make_station_list(A="Peak"),
        ]
    )
    feeds.load_station_catalog(store)
    deliver(source_responses=[make_station_list(A="Hill")])
    assert collect_column(
        feeds.load_station_catalog(store).orderBy("station_id"), "station_name"
    ) == ["Hill", "Lake"]
    history_df = store.station_versions.read().orderBy("station_id", "ingested_at")
    assert collect_column(history_df, "station_name") == [
        "Hill",
        "Peak",
        "Hill",
        "Lake",
    ]


def test_backfill_is_idempotent_and_quarantines_invalid_files(store, tmp_path):
    backfill_dir = tmp_path / "old"
    backfill_dir.mkdir()
    payload = gzip.compress(json.dumps(make_price_cells("202001", "...")).encode())
    contents = {
        "7060-202001-1": payload,
        "7060-202001-2": payload,
        "7060-202001-3": payload[:-9],
        "7060-202002-4": payload,
        "notes": payload,
    }
    for mtime_offset, (name, content) in enumerate(contents.items()):
        (backfill_dir / f"{name}.json.gz").write_bytes(content)
        os.utime(
            backfill_dir / f"{name}.json.gz",
            (0, utc_timestamp("2020-02-10").timestamp() + mtime_offset),
        )

    expected = [
        {
            "ref_month": month("2020-01"),
            "files": 3,
            "stored_rows": 4,
            "marker_rows": 4,
            "last_ingested_at": utc_timestamp("2020-02-10"),
        },
        {
            "ref_month": month("2020-02"),
            "files": 1,
            "stored_rows": 0,
            "marker_rows": 0,
            "last_ingested_at": None,
        },
    ]
    for _ in range(2):
        summary_df = backfill_price_index(store, str(backfill_dir))
        assert_same_rows(
            summary_df,
            [row | {"source_id": 7060, "rejected_files": 1} for row in expected],
        )
    assert sorted(collect_column(store.quarantine.read(), "reason")) == [
        "malformed",
        "wrong_month",
    ]


def test_basket_history_matches_sequential_snapshot_merge(store, deliver, data_dir):
    responses = [
        row
        for row in read_table(data_dir, "source_responses")
        if row["feed"] == "basket"
    ]
    responses.sort(key=lambda row: (row["fetched_at"], row["response_id"]))
    for batch in (responses[:6], responses[6:], []):
        deliver(source_responses=batch)
        history_df = sync_basket_history(store)
    snapshots = collect_records(
        query_arrow(open_duckdb(data_dir), sql_definition("basket_snapshots"))
    )
    assert_same_rows(history_df, brute_force.basket_history(snapshots))


def test_refresh_reads_and_rewrites_only_partitions_in_revision_window(store, deliver):
    months = [shift_month(month("2020-01"), offset) for offset in range(48)]
    deliver(
        index_observations=[
            make_observation(ref_month, Decimal(1), category_id=key)
            for ref_month in months
            for key in (10, 11)
        ],
        basket_categories=[
            make_category(10, "1", "Food"),
            make_category(11, "2", "Housing"),
        ],
        source_responses=[
            make_price_response(make_price_cells("202201", "3"), "202201")
        ],
    )
    file_by_month = {
        file.parent.name.removeprefix("part="): file
        for file in get_input_files(update_monthly_table(store))
    }
    with unreadable(
        file
        for ref_month, file in file_by_month.items()
        if not "2021-02" < ref_month < "2023-01"
    ):
        refreshed_df = refresh_inflation(store)
    rewritten_months = sorted(
        ref_month
        for ref_month, file in file_by_month.items()
        if file not in get_input_files(refreshed_df)
    )
    assert rewritten_months == [str(ref_month) for ref_month in months[24:36]]
    assert_same_rows(refreshed_df, Warehouse(store.inputs, store).inflation_monthly)
    food_rates = collect_column(
        refreshed_df.filter("category_code = '1'").orderBy("ref_month"), "rate_12m_pct"
    )
    baseline_rate = 100 * (1.01**12 - 1)
    revised_rate = 100 * (1.03 * 1.01**11 - 1)
    assert food_rates[23:37] == pytest.approx(
        [baseline_rate, 3, *[revised_rate] * 11, baseline_rate]
    )


def test_refresh_processes_rows_appended_by_interrupted_run(store, deliver):
    classification = {"id": 315, "categorias": [{"id": 11, "nome": "2.Housing"}]}
    basket = {
        "periodicidade": {"inicio": 202001, "fim": 202610},
        "classificacoes": [classification],
    }
    deliver(
        index_observations=[
            make_observation(month("2026-10"), Decimal(1), category_id=key)
            for key in (10, 11, 12)
        ],
        basket_categories=[
            make_category(10, "1", "Food"),
            make_category(11, "9", "Other"),
            make_category(12, "5", "Transport"),
        ],
        source_responses=[
            make_price_response(make_price_cells("202610", "...")),
            make_response("basket", "7060", basket, expected_count=1),
        ],
    )
    assert sorted(collect_column(update_monthly_table(store), "category_code")) == [
        "1",
        "5",
        "9",
    ]
    feeds.load_price_index(store)
    assert sorted(collect_column(refresh_inflation(store), "category_code")) == [
        "2",
        "5",
    ]


def test_refresh_recomputes_revised_series_only_in_revision_window(
    store, deliver, monkeypatch
):
    months = [shift_month(month("2020-01"), offset) for offset in range(72)]
    classification = {"id": 315, "categorias": [{"id": 11, "nome": "2.Housing"}]}
    basket = {
        "periodicidade": {"inicio": 202001, "fim": 202610},
        "classificacoes": [classification],
    }
    deliver(
        index_observations=[
            make_observation(ref_month, Decimal(1), category_id=key)
            for ref_month in months
            for key in (10, 11)
        ],
        basket_categories=[make_category(10, "1", "Food")],
        source_responses=[
            make_price_response(make_price_cells("202201", "3"), "202201"),
            make_response("basket", "7060", basket, expected_count=1),
        ],
    )
    update_monthly_table(store)
    captured_dfs = []
    with_yearly_rate = inflation.with_yearly_rate
    with monkeypatch.context() as patch:
        patch.setattr(
            inflation,
            "with_yearly_rate",
            lambda df: captured_dfs.append(df) or with_yearly_rate(df),
        )
        refreshed_df = refresh_inflation(store)
    # The newly mapped category affects every month, but must not trigger a full recompute of the other category.
    assert captured_dfs[0].filter("category_code = '2'").count() == len(months)
    assert (
        sorted(
            collect_column(captured_dfs[0].filter("category_code = '1'"), "ref_month")
        )
        == months[13:36]
    )
    assert_same_rows(refreshed_df, Warehouse(store.inputs, store).inflation_monthly)
