import duckdb
import pytest
from pyspark.sql import functions as F

from priceflow.llm import definitions, queries
from priceflow.llm.exact_dedup import mark_exact_copies
from tests.comparing import assert_same_rows, get_physical_plan, query_arrow
from tests.llm.texts import EDGE_CASE_TEXTS, assign_ids, generate_text

ROWS = [
    *assign_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            "A b",
            "a b",
            "a  b",
            "a b ",
            generate_text(1, 100_000),
            generate_text(1, 100_000),
        ]
    ),
    *((100 + i, "hot" if i % 3 == 0 else f"text {i % 70}") for i in range(600)),
    *[(None, "hot"), (None, "no id"), (None, "no id"), (7, "twice"), (7, "twice")],
    *[
        (-(2**63), "extreme"),
        (2**63 - 1, "extreme"),
        (-(2**63), "lowest"),
        (None, "lowest"),
    ],
]


def reference_exact_dedup(select_id=min):
    for doc_id, text in ROWS:
        ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = select_id(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        yield {
            "doc_id": doc_id,
            "keep_id": keep_id,
            "group_size": len(ids),
            "kept": doc_id == keep_id,
        }


def test_query_matches_sql_definition(spark, folder_of, data_dir):
    for input_dir in (folder_of(ROWS), data_dir):
        connection = duckdb.connect().execute(
            f"create view documents as from '{input_dir}/documents.parquet'"
        )
        expected = query_arrow(connection, definitions.EXACT_DEDUP_SQL)
        assert_same_rows(queries.exact_dedup(spark, input_dir), expected)


@pytest.mark.parametrize(
    ("partitions", "fan_in", "rounds"), [(1, 2, 1), (11, 2, 4), (10, 3, 3)]
)
def test_duplicate_groups_are_independent_of_merge_tree_shape(
    documents, partitions, fan_in, rounds
):
    marked_df = mark_exact_copies(
        documents(ROWS).repartition(partitions), fan_in=fan_in
    )
    assert get_physical_plan(marked_df).count(") FlatMapGroupsInArrow") == rounds
    assert_same_rows(
        marked_df.select("doc_id", "copies.*").drop("digest"), reference_exact_dedup()
    )


def test_hash_collisions_do_not_merge_distinct_texts(documents):
    marked_df = mark_exact_copies(
        documents(ROWS), fan_in=2, digest=lambda text: F.lit(bytes(32))
    )
    assert_same_rows(
        marked_df.select("doc_id", "copies.*").drop("digest"), reference_exact_dedup()
    )


def test_query_keeps_max_id_per_duplicate_group(spark, folder_of):
    assert_same_rows(
        queries.exact_dedup(spark, folder_of(ROWS)).drop("text_sha256"),
        reference_exact_dedup(max),
    )
