import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from priceflow.llm import mixing, queries
from priceflow.llm.corpus import read_table
from tests.comparing import (
    assert_same_rows,
    collect_column,
    get_physical_plan,
    collect_records,
)
from tests.llm.texts import EDGE_CASE_TEXTS, count_shuffles_with_column, split_words

WEIGHTS_SCHEMA = "source string, weight double"


def generate_corpus(doc_counts):
    rng = random.Random(1)
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [
        (doc_id, "w " * rng.randrange(1, 60), source)
        for doc_id, source in enumerate(sources)
    ]


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark, folder_of):
    # In sort order, sources B, a, c, é, null have weights 1, 2, 3, 1, 2 and share a 1,000-word budget. The target
    # for c (3 * 111) is capped at 30, then the target for a (2 * 194) at 300, leaving 670 words for B and null.
    sizes = {"a": 100, None: 490, "é": 0, "B": 400, "c": 10}
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    result_df = queries.source_mix(spark, folder_of(rows)).orderBy("doc_id")
    assert collect_column(result_df, "target") == pytest.approx(
        [300, 670 * 2 / 3, 0, 670 / 3, 30]
    )


def test_each_source_is_within_one_document_of_its_target(spark, folder_of):
    rows = generate_corpus({"hot": 2000, "b": 300, "c": 700, "d": 40, None: 500})
    rows += [(10_000 + i, text, "b") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += (
        [(None, "no id", "c")] * 300
        + [rows[0]] * 300
        + [(20_000, "w " * 200_000, "long")]
    )
    docs_by_id = {doc_id: (text, source) for doc_id, text, source in rows}
    by_source = defaultdict(list)
    for row in collect_records(queries.source_mix(spark, folder_of(rows))):
        text, source = docs_by_id[row["doc_id"]]
        rate = row["target"] / row["source_size"]
        assert (
            row["size"] == len(split_words(text))
            and row["taken"] == row["copies"] * row["size"]
        )
        assert math.floor(rate) <= row["copies"] <= math.ceil(rate) <= 3
        by_source[source].append(row)
    assert {source: len(group) for source, group in by_source.items()} == Counter(
        row[2] for row in rows
    )
    for group in by_source.values():
        assert group[0]["source_size"] == sum(collect_column(group, "size"))
        assert abs(sum(collect_column(group, "taken")) - group[0]["target"]) <= max(
            collect_column(group, "size")
        )
    source_stats = [group[0] for group in by_source.values()]
    assert sum(collect_column(source_stats, "target")) == pytest.approx(
        sum(collect_column(source_stats, "source_size"))
    )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(documents, frame):
    rows = generate_corpus({"a": 300, "b": 100, "unlisted": 50})
    weights_df = frame(WEIGHTS_SCHEMA, [("a", 1.0), ("b", 2.0), ("absent", 5.0)])
    planned_rows = collect_records(
        mixing.plan_mix(documents(rows), weights_df, share=0.5)
    )
    expected = [row for row in planned_rows for _ in range(row.pop("mix")["copies"])]
    assert set(collect_column(expected, "source")) == {"a", "b"}
    assert_same_rows(
        mixing.mix_sources(documents(rows[::-1]).repartition(5), weights_df, share=0.5),
        expected,
    )
    reseeded_df = mixing.mix_sources(documents(rows), weights_df, share=0.5, seed=1)
    assert sorted(collect_column(reseeded_df, "doc_id")) != sorted(
        collect_column(expected, "doc_id")
    )


def test_copy_counts_match_systematic_sampling_per_source(documents, frame):
    docs_df = documents(generate_corpus({"a": 900, "b": 200, None: 30}))
    planned_df = mixing.plan_mix(
        docs_df, frame(WEIGHTS_SCHEMA, [("a", 4.0), ("b", 3.0), (None, 2.0)]), seed=7
    )
    offset_expr = "pmod(xxhash64(7, struct(source)), 67108864) / 67108864 as offset"
    rows = collect_records(
        planned_df.selectExpr(
            "source", "text", "mix.*", "xxhash64(7, doc_id, text) as draw", offset_expr
        )
    )
    num_buckets = math.isqrt(len(rows)) // 16 + 1
    for source in ("a", "b", None):
        group = [row for row in rows if row["source"] == source]
        group.sort(
            key=lambda row: (
                len(split_words(row["text"])),
                row["draw"] % num_buckets,
                row["draw"],
            )
        )
        rate = group[0]["target"] / sum(len(split_words(row["text"])) for row in group)
        cumulative_copies = [
            math.floor(group[0]["offset"] + i * rate) for i in range(len(group) + 1)
        ]
        assert collect_column(group, "copies") == [
            after - before for before, after in itertools.pairwise(cumulative_copies)
        ]


def test_text_is_shuffled_once_for_mixing_and_never_for_planning(
    shuffling_spark, tiny_dir
):
    docs_df = read_table(shuffling_spark, tiny_dir)
    assert (
        count_shuffles_with_column(
            "text",
            get_physical_plan(
                mixing.mix_sources(docs_df, mixing.cyclic_weights(docs_df, [1, 2]))
            ),
        )
        == 1
    )
    assert (
        count_shuffles_with_column(
            "text", get_physical_plan(queries.source_mix(shuffling_spark, tiny_dir))
        )
        == 0
    )
