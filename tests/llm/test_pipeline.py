from collections import Counter

import corpus_pipeline
from priceflow.llm import byte_pairs, queries
from tests.comparing import collect_column, collect_records
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text


def test_each_stage_processes_previous_stage_output(spark, folder_of):
    clean = [(i, generate_text(i, 100), "a" if i < 40 else "b") for i in range(60)]
    low_quality = [
        (100 + i, text, "a")
        for i, text in enumerate([*EDGE_CASE_TEXTS, "buy now " * 50])
    ]
    duplicates = [
        (-1, clean[50][1], "a"),
        clean[51],
        (None, clean[52][1], "a"),
        (200, generate_text(53, 98), "b"),
    ]
    tokens_df = corpus_pipeline.run_pipeline(
        spark, folder_of(clean + low_quality + duplicates)
    )

    # The 60 clean documents set the word budget: 1/3 goes to source a (40 documents) and 2/3 to source b (20).
    decoded_rows = collect_records(
        byte_pairs.decode(tokens_df, queries.load_default_vocabulary())
    )
    sample_counts = Counter(collect_column(decoded_rows, "doc_id"))
    assert [sample_counts.pop(doc_id) for doc_id in range(40, 60)] == [2] * 20
    assert list(sample_counts.values()) == [1] * 20 and set(sample_counts) < set(
        range(40)
    )
    assert all(
        row["decodes_to_text"] and row["decoded"].decode() == clean[row["doc_id"]][1]
        for row in decoded_rows
    )


def test_no_stage_truncates_long_documents(spark, folder_of):
    prefix = generate_text(1, 100_000)
    suffix = generate_text(2, 100_000)
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {suffix} end",
        f"{prefix} {suffix} end",
        f"{prefix} {prefix}",
    ]
    rows = [
        (doc_id, text, "a")
        for doc_id, text in enumerate([*texts, f"{prefix} {generate_text(3, 100_000)}"])
    ]
    actual = collect_records(
        corpus_pipeline.run_pipeline(spark, folder_of(rows))
        .drop("ids")
        .orderBy("doc_id")
    )
    assert [(row["doc_id"], row["decodes_to_text"]) for row in actual] == [
        (0, True),
        (4, True),
    ]
