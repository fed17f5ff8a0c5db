from decimal import Decimal
from random import Random

import pytest

from priceflow.functions.dates import shift_month
from priceflow.plans import shops
from priceflow.plans.warehouse import Warehouse
from priceflow.reports.queries import repricing_report
from priceflow.runtime import materialize
from priceflow.sources.inputs import SCHEMAS
from tests import awkward
from tests.building import (
    make_category,
    make_change,
    month,
    make_amount_change,
    make_product_insert,
    make_observation,
)
from tests.comparing import (
    assert_same_rows,
    collect_column,
    get_physical_plan,
    collect_records,
)


def test_late_arriving_price_is_ordered_by_effective_time(inputs, deliver):
    insert_event = make_product_insert(1, "2025-09-15 12:00:00+00")
    change_log = [
        insert_event,
        make_amount_change("cost", 1, "2026-02-20 12:00:00+00", 1900),
        make_amount_change("price", 1, "2026-03-10 12:00:00+00", 2650),
        make_amount_change("price", 1, "2026-01-05 12:00:00+00", 2580),
        make_change(
            "product",
            "U",
            1,
            {"name": "Rice 5 kg", "shop_id": 2, "initial_price_cents": 1},
        ),
        make_change("product", "T", None),
        make_change("product", "D", 1),
    ]
    deliver(shop_changes=[*change_log, insert_event])
    history = collect_records(
        Warehouse(inputs).product_price_history.orderBy("version_no")
    )
    assert [
        (
            row["price_cents"],
            row["cost_cents"],
            f"{row['valid_from']:%F}",
            f"{row['valid_to']:%F}",
        )
        for row in history
    ] == [
        (2500, 1800, "2025-09-15", "2026-01-05"),
        (2580, 1800, "2026-01-05", "2026-02-20"),
        (2580, 1900, "2026-02-20", "2026-03-10"),
        (2650, 1900, "2026-03-10", f"{change_log[-1]['committed_at']:%F}"),
    ]


def test_unpublished_month_uses_latest_published_inflation(inputs, deliver):
    national_rows = [
        make_observation(shift_month(month("2025-06"), offset), Decimal(1))
        for offset in range(16)
    ]
    deliver(
        index_observations=[
            *national_rows,
            make_observation(month("2026-09"), Decimal(3), region_id=2),
        ],
        basket_categories=[make_category(10, "1101002", "Rice")],
        shop_changes=[
            make_change("shop", "I", 1, {"region_id": 2}),
            make_product_insert(1, "2025-08-01 01:00:00+00", price=1000, cost=800),
            make_amount_change("price", 1, "2025-10-01 12:00:00+00", 1050),
            make_amount_change("price", 1, "2026-11-02 12:00:00+00", 1500),
        ],
    )
    facts = {
        f"{row['ref_month']:%Y-%m}": row
        for row in collect_records(Warehouse(inputs).repricing_fact)
    }
    assert (
        min(facts),
        facts["2025-07"]["inflation_12m_pct"],
        facts["2025-07"]["margin_pct"],
    ) == ("2025-07", 0, 20)
    assert [
        facts[period]["inflation_origin"]
        for period in ("2026-08", "2026-09", "2026-10")
    ] == ["national", "local", None]

    inflation_adjusted_price = 1000 * 1.01**11 * 1.03
    for period in ("2026-09", "2026-10"):
        assert facts[period]["inflation_month"] == month("2026-09")
        assert facts[period]["min_repricing_pct"] == pytest.approx(
            100 * (inflation_adjusted_price / 1050 - 1)
        )
    assert facts["2026-11"]["gap_pct"] == pytest.approx(
        100 * (inflation_adjusted_price / 1500 - 1)
    )
    assert facts["2026-11"]["min_repricing_pct"] == 0


@pytest.mark.parametrize("build", [shops.product_timeline, shops.product_price_history])
def test_hot_key_slicing_preserves_product_history(frame, build):
    events_df = shops.extract_product_events(
        frame(SCHEMAS["shop_changes"], awkward.generate_changes(Random(2)))
    )
    merged_events_df = materialize(shops.product_instants(events_df), "instants")
    sliced_df = build(merged_events_df, hot_key_rows=5)
    assert "_slice" in get_physical_plan(sliced_df)
    assert_same_rows(sliced_df, build(merged_events_df))


def test_repricing_report_sorts_by_largest_increase_first(spark, tiny_dir):
    report = collect_records(repricing_report(spark, tiny_dir))
    sort_keys = [
        (
            -row["min_repricing_pct"],
            row["product_name"] is None,
            row["product_name"],
            row["product_id"],
        )
        for row in report
    ]
    assert sort_keys == sorted(sort_keys)
    assert report[0]["min_repricing_pct"] > 0


def test_repricing_report_can_exclude_deleted_products(spark, inputs, deliver):
    insert_events = [
        make_product_insert(product_id, "2026-01-05 12:00:00+00")
        for product_id in (1, 2)
    ]
    deliver(
        shop_changes=[*insert_events, make_change("product", "D", 1)],
        index_observations=[],
        basket_categories=[],
    )
    assert collect_column(
        repricing_report(spark, inputs.folder, with_deleted=False), "product_id"
    ) == [2]
