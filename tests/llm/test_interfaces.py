"""Contract tests for all operators and stages: empty tables, null rows, column name conflicts and physical plans."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from priceflow.llm import classifier, queries
from priceflow.llm.boosted_trees import fit_forest
from priceflow.llm.licenses import scan_licenses
from priceflow.llm.near_dedup import mark_near_copies
from tests.comparing import get_physical_plan, collect_records
from tests.llm.texts import generate_text

UNTRAINED_FOREST = fit_forest(np.zeros((0, len(classifier.FEATURE_NAMES))), np.zeros(0))
CONFLICTING_COLUMNS = "key row_key found found_key Found_Found found_size verdict quality mix tokens kept count size a.b".split()
ROWS = [
    (None, None, None),
    (1, "", "a"),
    (2, generate_text(1, 80), "a"),
    (2, generate_text(1, 80), "a"),
    (3, generate_text(1, 79), None),
]


def with_conflicting_columns(docs_df):
    return docs_df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_tables_null_rows_and_conflicting_columns(
    spark, documents, stage
):
    assert collect_records(stage(spark, documents([]), "")) == []
    docs_df = with_conflicting_columns(documents(ROWS))
    result = collect_records(stage(spark, docs_df, ""))
    input_rows = collect_records(docs_df)
    if stage is corpus_pipeline.tokenize:
        assert len(result) == len(ROWS) and all(
            row["decodes_to_text"] for row in result
        )
    else:
        assert result and all(row in input_rows for row in result)


@pytest.mark.parametrize("query", [queries.license_scan])
def test_scans_run_in_jvm_without_shuffle(spark, tiny_dir, query):
    plan = get_physical_plan(query(spark, tiny_dir))
    assert not re.search(r"\) \w*(Python|Arrow|Pandas|Exchange)", plan)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


@pytest.mark.parametrize(
    "query", [queries.quality_rules, queries.quality_classifier, queries.bpe_round_trip]
)
def test_per_document_queries_use_single_udf_without_shuffle(spark, tiny_dir, query):
    plan = get_physical_plan(query(spark, tiny_dir))
    assert (
        plan.count(") ArrowEvalPython") == 1
        and "pythonUDF1" not in plan
        and "Exchange" not in plan
    )
