import random

import duckdb
import pytest

from priceflow.llm import corpus, definitions, queries, substring_dedup
from priceflow.llm.substring_dedup import remove_repeated_passages
from tests.comparing import (
    assert_same_rows,
    collect_column,
    get_physical_plan,
    query_arrow,
)
from tests.llm.texts import (
    HASH_COLLISION_PAIR,
    EDGE_CASE_TEXTS,
    assign_ids,
    generate_text,
    count_shuffles_with_column,
    generate_words,
    sliding_windows,
    split_words,
)


def reference_substring_dedup(rows, width):
    min_id_by_ngram = {}
    for doc_id, text in sorted(rows, key=lambda row: -row[0]):
        min_id_by_ngram.update(
            dict.fromkeys(sliding_windows(split_words(text), width), doc_id)
        )
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, ngram in enumerate(sliding_windows(words, width))
            if min_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_removed": len(removed_positions),
            "text": " ".join(remaining_words),
        }


def test_query_matches_reference_sql(spark, folder_of, data_dir):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            generate_text(1, 13),
            "\n\t".join(generate_words(1, 13)),
            generate_text(1, 13).upper(),
            generate_text(2, 12),
            generate_text(2, 12),
        ],
        *[
            f"{generate_text(3, 30)} {generate_text(3, 30)}",
            "la " * 50,
            "la " * 20 + "end",
        ],
        *[f"{generate_text(4, 50_000)} end", f"start {generate_text(4, 40_000)}"],
        *(
            f"{generate_text(100 + seed, seed)} {generate_text('passage', 60)} {generate_text(200 + seed, seed)}"
            for seed in range(30)
        ),
    ]
    rows = [
        *assign_ids(texts),
        (None, generate_text(1, 20)),
        *[(900, generate_text(5, 20))] * 2,
    ]
    rows += [(900, generate_text(3, 20)), (901, generate_text(5, 15))]
    for input_dir in (folder_of(rows), data_dir):
        conn = duckdb.connect().execute(
            f"create view documents as from '{input_dir}/documents.parquet'"
        )
        expected = query_arrow(conn, definitions.PASSAGE_DEDUP_SQL)
        assert_same_rows(queries.substring_dedup(spark, input_dir), expected)


@pytest.mark.parametrize("width", [2, 7, 12])
def test_small_vocabulary_texts_match_reference(documents, width):
    rng = random.Random(width)
    vocabulary = "abcdefghijklmnop" if width == 2 else "ab"
    rows = [
        (
            rng.randrange(60),
            " ".join(rng.choices(vocabulary, k=rng.randrange(4 * width))),
        )
        for _ in range(80)
    ]
    result_df = (
        remove_repeated_passages(documents(rows), width)
        .select("doc_id", "passages.*")
        .drop("passages")
    )
    assert_same_rows(result_df, reference_substring_dedup(rows, width))


def test_long_passage_is_reported_as_single_span_with_source(documents):
    rows = [
        (7, f"{generate_text(1, 5)} {generate_text(0, 500)}"),
        (9, f"{generate_text(2, 20)} {generate_text(0, 500)} {generate_text(3, 20)}"),
    ]
    result_df = (
        remove_repeated_passages(documents(rows), output="found")
        .orderBy("doc_id")
        .select("found.passages")
    )
    assert collect_column(result_df, "passages") == [
        [],
        [{"start": 20, "end": 520, "source_id": 7, "source_start": 5}],
    ]


def test_frequent_passages_are_found_across_many_shards(documents, monkeypatch):
    monkeypatch.setattr(substring_dedup, "TEXT_BYTES_PER_SHARD", 2000)
    texts = [
        f"{generate_text(seed, seed % 5)} {generate_text('common', 20)} {generate_text(-seed, seed % 3)}"
        for seed in range(1, 200)
    ]
    rows = assign_ids(
        [
            *texts,
            *[generate_text("copied", 30)] * 200,
            f"{generate_text('copied', 16)} but then {generate_text('own', 20)}",
        ]
    )
    result_df = (
        remove_repeated_passages(documents(rows))
        .select("doc_id", "passages.*")
        .drop("passages")
    )
    assert_same_rows(result_df, reference_substring_dedup(rows, 13))


def test_near_duplicates_across_blocks_and_partitions_match_reference(documents):
    rng = random.Random(5)
    base_words = generate_words("page", 120)
    texts = [
        " ".join(f"new{n}" if rng.random() < 0.02 else word for word in base_words)
        for n in range(1500)
    ]
    rows = [*assign_ids(texts), *[(40, texts[7])] * 50]
    result_df = (
        remove_repeated_passages(documents(rows).repartition(3))
        .select("doc_id", "passages.*")
        .drop("passages")
    )
    assert_same_rows(result_df, reference_substring_dedup(rows, 13))


def test_hash_collisions_do_not_merge_separate_passages(documents):
    rows = assign_ids(
        f"{generate_text(1, 30)} {word} {generate_text(2, 30)}"
        for word in HASH_COLLISION_PAIR
    )
    result_df = (
        remove_repeated_passages(documents(rows))
        .select("doc_id", "passages.*")
        .drop("passages")
    )
    assert_same_rows(result_df, reference_substring_dedup(rows, 13))


def test_text_column_is_not_shuffled_after_bucketing(
    shuffling_spark, tiny_dir, monkeypatch
):
    plans = []
    original_materialize = corpus.materialize
    monkeypatch.setattr(
        corpus,
        "materialize",
        lambda *args: plans.append(get_physical_plan(args[0]))
        or original_materialize(*args),
    )
    plans.append(get_physical_plan(queries.substring_dedup(shuffling_spark, tiny_dir)))
    assert sum(plan.count("Bucketed: true") for plan in plans) == 4
    assert sum(count_shuffles_with_column("text", plan) for plan in plans) == 0
    assert not [
        table for table in shuffling_spark.catalog.listTables() if not table.isTemporary
    ]


def test_salted_key_spreads_duplicate_rows_across_buckets(documents):
    duplicates_df = (
        documents([(None, "same")] * 600)
        .repartition(60)
        .withColumn("key", corpus.salted_row_key())
    )
    bucketed_df = corpus.materialize_bucketed(duplicates_df, "key", 8, "texts")
    rows_per_file = collect_column(
        bucketed_df.selectExpr("input_file_name() as file").groupBy("file").count(),
        "count",
    )
    assert sum(rows_per_file) == 600 and max(rows_per_file) < 200
