import random
from collections import Counter

import numpy as np
import pyarrow as pa

from priceflow.llm import arrays, queries
from priceflow.llm.corpus import read_table
from priceflow.llm.quality_rules import (
    RepetitionStats,
    QualityThresholds,
    apply_quality_rules,
)
from tests.comparing import assert_same_rows, collect_column, collect_records
from tests.llm.texts import (
    HASH_COLLISION_PAIR,
    EDGE_CASE_TEXTS,
    generate_text,
    sliding_windows,
    split_words,
)


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = sliding_windows(words, 8)
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum((text or "").count(symbol) for symbol in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def ngram_coverage(text, n):
    words = split_words(text)
    seen = set()
    covered = set()
    for start, ngram in enumerate(sliding_windows(words, n)):
        covered.update(range(start, start + n) if ngram in seen else ())
        seen.add(ngram)
    return sum(len(words[i]) for i in covered) / max(sum(map(len, words)), 1)


def stuttering(seed):
    rng = random.Random(seed)
    return "".join(
        rng.choice(["a", "é#", "a"]) + rng.choice("  \n\t")
        for _ in range(rng.randrange(80))
    )


def test_base_metrics_match_reference(spark, folder_of):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(stuttering, range(150)),
        generate_text(1, 60_000) + " " + generate_text(1, 30_000),
        "w" * 400_000,
    ]
    rows = [*enumerate(texts), (None, texts[20]), (20, texts[20])]
    expected = [reference_quality_metrics(*row) for row in rows]
    assert_same_rows(
        queries.quality_rules(spark, folder_of(rows)).select(*expected[0]), expected
    )


def test_hash_collisions_do_not_count_as_repeated_lines_or_ngrams(spark, folder_of):
    rows = [
        (1, "\n".join(HASH_COLLISION_PAIR)),
        (2, " ".join(f"{generate_text(1, 7)} {word}" for word in HASH_COLLISION_PAIR)),
    ]
    expected = [reference_quality_metrics(*row) for row in rows]
    assert_same_rows(
        queries.quality_rules(spark, folder_of(rows)).select(*expected[0]), expected
    )


def test_ngrams_are_compared_by_words_when_all_hashes_collide(monkeypatch):
    texts = [*map(stuttering, range(30))]
    monkeypatch.setattr(arrays, "mix", lambda values: np.zeros(len(values), np.uint64))
    ((_, (repeat_counts, _)),) = RepetitionStats(
        arrays.to_text_buffer(pa.array(texts))
    ).ngrams([8])
    assert repeat_counts.tolist() == [
        reference_quality_metrics(0, text)["n_repeat_words"] for text in texts
    ]


def test_ngram_coverage_counts_characters_of_later_occurrences(documents):
    texts = [*EDGE_CASE_TEXTS, *map(stuttering, range(100))]
    quality_df = apply_quality_rules(
        documents(texts), QualityThresholds(max_ngram_coverage={9: 1, 2: 1, 4: 1})
    ).orderBy("doc_id")
    actual = collect_column(quality_df.select("quality.*"), "ngram_coverage")
    assert actual == [[ngram_coverage(text, n) for n in (2, 4, 9)] for text in texts]


def test_each_rule_reports_its_rejection_reason(documents):
    texts_by_reason = {
        None: generate_text(1, 20),
        "too_short": generate_text(1, 19),
        "repeated_words": f"{generate_text(2, 50)} {generate_text(2, 10)}",
        "repeated_lines": generate_text(3, 50) + "\nread more" * 3,
        "repeated_ngrams": " ".join(
            f"{generate_text(4, 6)} {generate_text(seed, 4)}" for seed in range(10, 16)
        ),
        "symbols": generate_text(5, 30) + " ####",
    }
    actual = collect_records(
        apply_quality_rules(documents(texts_by_reason.values()))
        .orderBy("doc_id")
        .select("quality.*")
    )
    assert [(row["reason"], row["kept"]) for row in actual] == [
        (reason, reason is None) for reason in texts_by_reason
    ]


def test_rules_drop_low_quality_and_keep_high_quality_documents(spark, data_dir):
    labeled_df = queries.quality_rules(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    eligible_df = labeled_df.filter("n_words >= 20").selectExpr(
        "quality", "int(kept) as kept"
    )
    pass_rates = dict(eligible_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.05
