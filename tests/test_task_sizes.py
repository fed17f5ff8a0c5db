"""Test that large tables are processed in partitions of bounded size, without unnecessary shuffles."""

import re

from priceflow.loads.store import observation_table
from priceflow.loads.upkeep import compact_observations
from priceflow.operators.skew import ROWS_PER_TASK, colocate
from priceflow.plans.inflation import inflation_fact
from priceflow.plans.warehouse import Warehouse
from priceflow.quality import checks
from priceflow.settings import DEMO
from priceflow.sinks import publish
from priceflow.sinks.table_set import TableSet
from priceflow.sources.inputs import SCHEMAS, Inputs
from priceflow.streaming.observations import CurrentObservationsStream
from tests.building import month


def make_large_table(spark, tasks_per_core=3):
    """Return a DataFrame sized for `tasks_per_core` tasks on each core, and the expected task count."""
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    df = spark.range(num_tasks * ROWS_PER_TASK)
    return (
        df.selectExpr("id div 100 as key", "id % 4 as kind", "id % 25 as item"),
        num_tasks,
    )


def get_plan_tree(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_counts(df):
    return [
        int(count)
        for count in re.findall(
            r"Exchange \w+partitioning\(.*, (\d+)\), [A-Z_]+", get_plan_tree(df)
        )
    ]


def test_colocate_scales_partition_count_with_input_size(spark):
    for tasks_per_core in (2, 4):
        df, num_tasks = make_large_table(spark, tasks_per_core)
        (num_partitions,) = get_shuffle_partition_counts(colocate(df, ["key"]))
        assert (
            0.8 * num_tasks <= num_partitions <= 2 * num_tasks
            and "REPARTITION_BY_NUM" in get_plan_tree(colocate(df, ["key"]))
        )


def test_panel_check_uses_single_shuffle_with_bounded_partitions(spark):
    df, num_tasks = make_large_table(spark)
    (num_partitions,) = get_shuffle_partition_counts(
        checks.check_complete_panel(df, ["key"], "kind", "item")
    )
    assert num_partitions >= 0.8 * num_tasks


def test_uniqueness_check_repartitions_before_aggregating(spark):
    df, num_tasks = make_large_table(spark)
    duplicates_df = checks.check_unique(df, ["key", "item"])
    assert (
        get_shuffle_partition_counts(duplicates_df)[0] >= 0.8 * num_tasks
        and "Aggregate" not in get_plan_tree(duplicates_df).partition("Exchange")[2]
    )


def test_publish_key_check_uses_bounded_partitions(spark, tmp_path, monkeypatch):
    colocated_keys = []
    monkeypatch.setattr(
        publish,
        "colocate",
        lambda df, keys: colocated_keys.append(keys) or colocate(df, keys),
    )
    assert (
        publish.publish_table(
            spark.range(5), "numbers", str(tmp_path), key=["id"]
        ).count()
        == 5
    )
    assert colocated_keys == [["id"]]


def test_observation_batch_merge_uses_single_shuffle(
    spark, frame, tmp_path, monkeypatch
):
    shuffles_per_write = []
    original_stage = TableSet.stage

    def spy_stage(table_set, tables, *args):
        shuffles_per_write.append(get_shuffle_partition_counts(tables["rows"]))
        return original_stage(table_set, tables, *args)

    monkeypatch.setattr(TableSet, "stage", spy_stage)
    stream = CurrentObservationsStream(spark, str(tmp_path))
    for batch_id in range(2):
        observation = {
            "source_id": 1,
            "ref_month": month("2020-01"),
            "response_id": batch_id,
            "raw_value": str(batch_id),
        }
        stream.apply(frame(SCHEMAS["index_observations"], [observation]), batch_id)
    assert [len(shuffles) for shuffles in shuffles_per_write] == [1, 1]
    current_df = stream.read(frame(SCHEMAS["basket_categories"], []))
    assert [
        tuple(row) for row in current_df.select("raw_value", "version_count").collect()
    ] == [("1", 2)]


def test_store_inventory_avoids_expand_operator(spark, frame, tmp_path):
    cell_key = {"source_id": 1, "ref_month": month("2020-01")}
    rows = [
        cell_key | {"response_id": response_id, "raw_value": str(response_id)}
        for response_id in (1, 2)
    ]
    observation_table(spark, str(tmp_path)).append(
        frame(SCHEMAS["index_observations"], rows)
    )
    inventory_df = compact_observations(spark, str(tmp_path))
    assert "Expand" not in get_plan_tree(inventory_df)
    assert tuple(
        inventory_df.select("row_count", "cell_count", "response_count").first()
    ) == (2, 1, 2)


def test_inflation_fact_sorts_in_bounded_partitions_before_join(spark, frame):
    df, num_tasks = make_large_table(spark)
    measure_columns = "change_pct ytd_pct rate_12m_pct weight_pct index_level".split()
    monthly_df = df.selectExpr(
        *(
            "'broad' as index_name",
            "string(key % 50) as category_code",
            "key as region_id",
            "1 as source_id",
        ),
        *(
            "add_months(date '2020-01-01', kind * 25 + item) as ref_month",
            "'published' as rate_origin",
        ),
        *[f"double(item) as {name}" for name in measure_columns],
    )
    category_version = ("broad", "1", month("2020-01"), None, "a", "group", "Food")
    schema = """index_name string, category_code string, valid_from date, valid_to date, version_id string,
        category_level string, category_name string"""
    fact_df = inflation_fact(monthly_df, frame(schema, [category_version]))
    post_shuffle_plan, _, _ = get_plan_tree(fact_df).partition(
        "Exchange rangepartitioning"
    )
    assert (
        "Join" in post_shuffle_plan
        and max(get_shuffle_partition_counts(fact_df)) >= 0.8 * num_tasks
    )


def test_tables_with_column_contracts_are_grouped_in_bounded_partitions(
    spark, frame, tmp_path
):
    df, num_tasks = make_large_table(spark)
    observations_df = df.selectExpr(
        *(
            "1737 as source_id",
            "key as region_id",
            "63 as variable_id",
            "7169L as category_id",
            "key as response_id",
        ),
        *(
            "add_months(date '2020-01-01', kind * 25 + item) as ref_month",
            "timestamp_seconds(item) as ingested_at",
        ),
        *("decimal(item) as obs_value", "string(item) as raw_value"),
    )
    input_overrides = {
        "index_observations": observations_df,
        "basket_categories": frame(SCHEMAS["basket_categories"], []),
    }
    warehouse = Warehouse(Inputs(spark, str(tmp_path), DEMO, input_overrides))
    for grouped_df in warehouse.get("current_observations", "inflation_monthly"):
        assert max(get_shuffle_partition_counts(grouped_df)) >= 0.8 * num_tasks
