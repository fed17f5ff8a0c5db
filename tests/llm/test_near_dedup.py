import itertools
import random

import pytest
from pyspark.sql import functions as F

from priceflow.llm import corpus, minhash, near_dedup, queries
from priceflow.llm.components import connected_components
from priceflow.llm.minhash import SimilarityConfig
from tests.building import read_table
from tests.comparing import assert_same_rows, collect_records
from tests.llm.texts import (
    HASH_COLLISION_PAIR,
    EDGE_CASE_TEXTS,
    assign_ids,
    generate_text,
    generate_words,
    sliding_windows,
)


def reference_near_dedup(rows, shingle_size):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            set(sliding_windows(words, min(shingle_size, len(words))))
            if words
            else set()
        )
    components = [{i} for i in range(len(rows))]
    for i, j in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, components):
        min_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        yield {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": min_id,
            "kept": doc_id == min_id,
        }


def replace_random_words(words, num_replacements, seed):
    positions = random.Random(seed).sample(range(len(words)), num_replacements)
    return " ".join(
        f"new{seed}-{i}" if i in positions else word for i, word in enumerate(words)
    )


def test_components_match_all_pairs_reference(spark, folder_of, tiny_dir):
    chain = generate_words("chain", 400)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["One", "oNE", "É", "é", "one two", "one  TWO one two"],
        # The first pair is exactly at the Jaccard threshold; the second is just below it.
        *[
            generate_text(1, 101),
            generate_text(1, 81),
            generate_text(2, 101),
            generate_text(2, 80),
        ],
        *(
            " ".join(chain[start : start + 100])
            for start in random.Random(1).sample(range(0, 300, 10), 30)
        ),
        *[generate_text(3, 50_000), generate_text(3, 45_000)],
        *(row["text"] for row in read_table(tiny_dir, "documents")),
    ]
    rows = [
        *assign_ids(texts),
        (None, generate_text(1, 100)),
        (None, generate_text(7, 30)),
        *[(900, generate_text(8, 30))] * 2,
        (900, "x"),
    ]
    assert_same_rows(
        queries.near_dedup(spark, folder_of(rows)), reference_near_dedup(rows, 2)
    )


def test_hash_collisions_do_not_link_documents_or_merge_shingles(spark, folder_of):
    rows = assign_ids([*HASH_COLLISION_PAIR, " x ".join(HASH_COLLISION_PAIR) + " x"])
    assert_same_rows(
        queries.near_dedup(spark, folder_of(rows)), reference_near_dedup(rows, 2)
    )


@pytest.mark.parametrize("as_if_large", [False, True])
def test_finds_all_near_duplicates_in_skewed_buckets(
    documents, monkeypatch, as_if_large
):
    if as_if_large:
        monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(near_dedup, "_SHINGLES_PER_CELL", 700)
        monkeypatch.setattr(near_dedup, "_MEMBERS_PER_LANE", 300)
        monkeypatch.setattr(near_dedup, "_VISITORS_PER_CELL", 4)
    base_words = generate_words("page", 150)
    texts = [replace_random_words(base_words, 2 + seed % 6, seed) for seed in range(90)]
    texts += [f"{text} and a tail" for text in texts[::7]]
    texts += [
        f"{generate_text('notice', 120)} {generate_text(seed, 10 + seed % 15)}"
        for seed in range(60)
    ]
    marked_df = near_dedup.mark_near_copies(
        documents(texts), SimilarityConfig(shingle_words=3), max_strays=2
    )
    assert_same_rows(
        marked_df.select("doc_id", "near.*"), reference_near_dedup(assign_ids(texts), 3)
    )


def test_comparison_count_is_bounded_for_large_cluster_and_shared_boilerplate(
    documents, monkeypatch
):
    comparison_counts = []
    original_connect = near_dedup._PairVerifier.connect

    def spy_connect(verifier, pairs, roots=None):
        comparison_counts.append(pairs.distinct().count())
        return original_connect(verifier, pairs, roots)

    def spy_connect_visitors(
        verifier,
        assignments,
        roots,
        connect_visitors=near_dedup._PairVerifier.connect_visitors,
    ):
        comparison_counts.append(assignments.filter("not is_host").count())
        return connect_visitors(verifier, assignments, roots)

    monkeypatch.setattr(near_dedup._PairVerifier, "connect", spy_connect)
    monkeypatch.setattr(
        near_dedup._PairVerifier, "connect_visitors", spy_connect_visitors
    )
    texts = [
        replace_random_words(generate_words("page", 200), 1, seed)
        for seed in range(500)
    ]
    texts += [
        f"{generate_text('notice', 150)} {generate_text(seed, 50)}"
        for seed in range(500)
    ]
    assert (
        near_dedup.mark_near_copies(documents(texts)).filter("near.kept").count() == 501
    )
    assert sum(comparison_counts) < 20 * len(texts)


def test_sketches_estimate_high_similarities_accurately(frame):
    pairs = [
        (prefix_len / 500, generate_text(seed, 500), generate_text(seed, prefix_len))
        for seed in range(40)
        for prefix_len in (400, 475, 500)
    ]
    left, right = (
        minhash.signature(F.col(name), SimilarityConfig(shingle_words=1))["sketch"]
        for name in ("one", "other")
    )
    sketches_df = frame("alike double, one string, other string", pairs).withColumns(
        {"one": left, "other": right}
    )
    sketch_cols = F.col("one"), F.col("other")
    error = F.abs(minhash.estimated_similarity(*sketch_cols) - F.col("alike"))
    distance = minhash.sketch_distance(*sketch_cols)
    summary_df = sketches_df.groupBy("alike").agg(
        F.avg(error).alias("error"), F.max(distance).alias("bits")
    )
    stats = {row["alike"]: row for row in collect_records(summary_df)}
    assert (
        stats[0.8]["error"] < 0.025
        and stats[0.95]["error"] < 0.012
        and stats[1.0]["error"] == 0
    )
    assert stats[0.8]["bits"] < SimilarityConfig().max_sketch_distance


def test_rejects_threshold_too_low_for_lsh_config():
    with pytest.raises(ValueError, match="fewer rows"):
        SimilarityConfig(min_percent=40)


def test_connected_components_maps_path_and_star_nodes_to_min_id(frame):
    path = random.Random(1).sample(range(10, 70), 60)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 140)), (5, 5)]
    roots = dict(connected_components(frame("one long, other long", edges)).collect())
    assert roots == {
        **dict.fromkeys(range(11, 70), 10),
        **dict.fromkeys([*range(101, 140), 500], 100),
    }
