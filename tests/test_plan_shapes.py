"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from priceflow.plans.warehouse import Warehouse
from priceflow.settings import DEMO
from priceflow.sources.change_log import pseudonymize_changes
from priceflow.sources.feeds import DECODERS, decode_feed
from priceflow.sources.inputs import Inputs
from priceflow.sources.responses import get_accepted_rows
from tests.building import month
from tests.comparing import get_physical_plan


@pytest.fixture
def tables(spark, tiny_dir):
    return Warehouse(Inputs(spark, tiny_dir, DEMO))


@pytest.mark.parametrize("feed", DECODERS)
def test_response_validation_parses_once_without_shuffles_or_python_udfs(tables, feed):
    responses_df = tables.source("source_responses").filter(f"feed = '{feed}'")
    plan = get_physical_plan(
        get_accepted_rows(decode_feed(tables.inputs, feed, responses_df))
    )
    assert "hashpartitioning" not in plan and "Python" not in plan
    assert f"EqualTo(feed,{feed})" in plan
    # Feeds with a nested or alternative schema use a second parser.
    assert plan.count("StructField(closed") <= 2


def test_monthly_inflation_shuffles_observations_once(tables):
    plan = get_physical_plan(tables.inflation_monthly)
    assert len(re.findall(r"hashpartitioning\([^)]*region_id", plan)) == 1
    assert "raw_value" not in plan


def test_national_headline_pushes_down_region_filter(tables):
    assert "EqualTo(region_id,1)" in get_physical_plan(tables.national_headline)


def test_drought_index_shuffles_daily_station_data_once(tables):
    assert get_physical_plan(tables.station_climate).count("hashpartitioning") == 1


def test_repricing_avoids_python_udfs_cross_joins_and_single_partition(tables):
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(tables.repricing_fact),
    )


def test_pseudonymization_applies_python_udf_only_to_shop_records(tables):
    pseudonymized_df = pseudonymize_changes(tables.source("shop_changes"), DEMO.secret)
    non_shop_plan, shop_plan, _ = re.split(
        r"(?<=ReadSchema)",
        pseudonymized_df._jdf.queryExecution().sparkPlan().toString(),
    )
    assert "Python" not in non_shop_plan and "Exchange" not in non_shop_plan + shop_plan
    assert shop_plan.index("ArrowEvalPython") < shop_plan.index("<=> shop")


def test_wide_decimal_column_is_pruned_before_observation_shuffle(inputs, deliver):
    deliver(index_observations=[], basket_categories=[])
    plan_nodes = get_physical_plan(Warehouse(inputs).inflation_monthly).split("\n\n")
    (shuffle,) = [
        node
        for node in plan_nodes
        if re.search(r"hashpartitioning\([^)]*region_id", node)
    ]
    assert "obs_value" not in shuffle
