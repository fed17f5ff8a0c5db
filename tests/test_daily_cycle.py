"""Tests for the daily run and the pre-publish quality gate. The secret and the tax ID are dummy values."""

import shutil
from decimal import Decimal

import pytest
from priceflow.plans import warehouse
from priceflow.plans.warehouse import Warehouse
from priceflow.publishing.marts import audit_warehouse, publish_shop_mart
from priceflow.quality import gate
from priceflow.sinks.publish import PublishBlockedByTestsError
from priceflow.sources.feeds import COMMODITY_QUOTES, SERIES_FEEDS, source_table
from priceflow.sources.inputs import SCHEMAS
from tests.building import (
    make_category,
    make_change,
    month,
    make_product_insert,
    make_observation,
)


@pytest.fixture
def sound_inputs(inputs, deliver):
    """Return minimal inputs that pass all data quality checks."""
    deliver(**dict.fromkeys(SCHEMAS, ()))
    deliver(
        survey_regions=[(1, "Country", "national", [])],
        basket_categories=[make_category(10, "7169", "General", "headline")],
        index_observations=[make_observation(month("2026-06"), Decimal(1))],
        shop_changes=[
            make_change("shop", "I", 1, {"tax_id": "00000000000191"}),
            make_product_insert(1, "2026-06-01 12:00:00+00"),
        ],
    )
    return inputs


def test_late_sources_warn_without_blocking():
    assert gate.verdicts({gate.FRESHNESS_CHECK: {"row_count": 2, "warnings": 2}}) == [
        (gate.FRESHNESS_CHECK, 2, "WARN", False)
    ]


def test_unknown_version_id_blocks_shop_mart_publish(sound_inputs, tmp_path):
    tables = Warehouse(sound_inputs)
    mart_df = tables.shop_repricing_mart
    tables.adopt(
        {
            "shop_repricing_mart": mart_df,
            "product_price_history": tables.product_price_history.limit(0),
        }
    )
    with pytest.raises(PublishBlockedByTestsError, match="version_id"):
        publish_shop_mart(tables, tmp_path)


def test_audit_decodes_each_feed_once(inputs, deliver, tmp_path, monkeypatch):
    deliver(**dict.fromkeys(SCHEMAS, []))
    requested_tables = []
    monkeypatch.setattr(
        warehouse,
        "source_table",
        lambda *args: requested_tables.append(args[1]) or source_table(*args),
    )
    with pytest.raises(PublishBlockedByTestsError), monkeypatch.context() as patch:
        patch.setattr(
            gate, "verdicts", lambda _: [gate.CheckResult("made_up", 1, "ERROR", True)]
        )
        audit_warehouse(Warehouse(inputs), str(tmp_path))
    assert sorted(name for name in requested_tables if name not in SCHEMAS) == sorted(
        [*SERIES_FEEDS, COMMODITY_QUOTES]
    )
