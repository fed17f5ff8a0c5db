import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from priceflow.llm import queries
from priceflow.llm.boosted_trees import BoostingParams, fit_forest
from priceflow.llm.classifier import (
    FEATURE_NAMES,
    extract_document_features,
    fit_quality_model,
    score_quality,
)
from tests.building import read_table
from tests.comparing import assert_same_rows, collect_column, collect_records
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text


def test_forest_learns_xor_and_matches_row_by_row_traversal():
    features = np.random.default_rng(1).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > -0.2)).astype(float)
    forest = fit_forest(features[:2000], labels[:2000])
    probabilities = forest.probability(features[2000:])
    assert ((probabilities > 0.5) == labels[2000:]).mean() > 0.97

    for row, probability in zip(features[2000:2020], probabilities):
        margin = forest.bias
        for feature, threshold, leaves in zip(
            forest.feature, forest.threshold, forest.leaf_value
        ):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            margin += leaves[node - len(feature)]
        assert np.isclose(probability, 1 / (1 + np.exp(-margin)))


def test_histogram_splits_match_exhaustive_search():
    """The last feature duplicates the first, so all of its splits tie with earlier ones."""
    rng = np.random.default_rng(2)
    features = rng.integers(0, 6, (400, 3))[:, [0, 1, 2, 0]].astype(float)
    labels = (
        features[:, 0] * features[:, 1] + rng.normal(0, 4, 400) > 8
    ) * rng.uniform(0.9, 1, 400)
    margin = np.full(400, np.log((labels.sum() + 1) / (401 - labels.sum())))

    def grow_tree(rows, residual, hessian, depth):
        def score_split(split):
            return sum(
                residual[child].sum() ** 2 / (hessian[child].sum() + 1)
                for child in split
            )

        splits = [
            (rows[values <= threshold], rows[values > threshold])
            for values in features[rows].T
            for threshold in range(6)
        ]
        valid_splits = [
            split
            for split in splits
            if depth and min(hessian[child].sum() for child in split) >= 1
        ]
        best_split = max([(rows,), *valid_splits], key=score_split)
        if len(best_split) == 1:
            margin[rows] += 0.2 * residual[rows].sum() / (hessian[rows].sum() + 1)
        else:
            for child in best_split:
                grow_tree(child, residual, hessian, depth - 1)

    for _ in range(5):
        probabilities = 1 / (1 + np.exp(-margin))
        grow_tree(
            np.arange(400),
            labels - probabilities,
            probabilities * (1 - probabilities),
            depth=3,
        )
    forest = fit_forest(features, labels, BoostingParams(trees=5, depth=3))
    assert (
        np.allclose(forest.probability(features), 1 / (1 + np.exp(-margin)))
        and 3 not in forest.feature
    )


def test_document_features_match_hand_computed_values():
    features = extract_document_features(
        pa.array(["", "Né ok!\nNé ok!", "w" * 500_000])
    )
    actual = dict(zip(FEATURE_NAMES, features[1], strict=True))
    expected = {
        "capitals": 2 / 15,
        "non_ascii": 4 / 15,
        "words": 4,
        "word_length": 2.5,
        "word_length_spread": 0.5,
    }
    expected |= {
        "words_ending_in_a_letter": 0.5,
        "duplicate_lines": 0.5,
        "coverage_2": 0.5,
        "coverage_3": 0,
    }
    assert {name: actual[name] for name in expected} == expected
    assert not features[0].any() and np.isfinite(features).all()


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_dir, folder_of
):
    labels = read_table(data_dir, "labels")
    scored = {
        row["doc_id"]: row
        for row in collect_records(queries.quality_classifier(spark, data_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scored.values())
    held_out = [label for label in labels if scored[label["doc_id"]]["held_out"]]
    assert (
        np.mean(
            [
                scored[label["doc_id"]]["predicted"] == label["quality"]
                for label in held_out
            ]
        )
        > 0.97
    )

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    input_dir = folder_of(
        [
            (row["doc_id"], row["text"], "elsewhere")
            for row in read_table(data_dir, "documents")[::-1]
        ]
    )
    pq.write_table(pa.Table.from_pylist(labels), f"{input_dir}/labels.parquet")
    assert_same_rows(queries.quality_classifier(spark, input_dir), scored.values())


def test_fits_small_sample_with_duplicate_null_and_unmatched_labels(documents, frame):
    texts = [generate_text(seed, 30) + "###" * 20 * (seed % 2) for seed in range(200)]
    docs_df = documents(
        [*enumerate(texts), (0, texts[0]), *((None, text) for text in EDGE_CASE_TEXTS)]
    )
    labels = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(200)),
        (0, 1),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    model = fit_quality_model(
        docs_df, frame("doc_id long, label int", labels), max_training_rows=60
    )
    scored_df = score_quality(docs_df, model).select("doc_id", "quality.*")
    assert all(
        row["kept"] == (row["doc_id"] % 2 == 0)
        for row in collect_records(scored_df.filter("doc_id is not null"))
    )
    assert all(0 < score < 1 for score in collect_column(scored_df, "score"))


def test_scores_default_to_one_half_without_labels(documents, frame):
    docs_df = documents(EDGE_CASE_TEXTS)
    model = fit_quality_model(docs_df, frame("doc_id long, label int", []))
    assert set(
        collect_column(score_quality(docs_df, model).select("quality.*"), "score")
    ) == {0.5}


def test_query_scores_long_texts_without_truncation(spark, folder_of):
    texts = [generate_text(seed, 30) + " ###" * 20 * (seed % 2) for seed in range(100)]
    input_dir = folder_of(
        [
            *texts,
            generate_text(0, 200_000),
            generate_text(0, 200_000) + " ###" * 130_000,
        ]
    )
    pq.write_table(
        pa.table({"doc_id": range(102), "quality": [1, 0] * 51}),
        f"{input_dir}/labels.parquet",
    )
    assert collect_column(
        queries.quality_classifier(spark, input_dir).orderBy("doc_id"), "predicted"
    )[100:] == [1, 0]
