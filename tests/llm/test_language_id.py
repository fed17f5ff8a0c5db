"""Language identification tests using synthetic languages, each with its own syllable distribution."""

import unicodedata
import zlib
from collections import Counter
from random import Random
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from priceflow.llm import language_id, queries
from priceflow.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_language,
)
from priceflow.llm.ngrams import CharacterNgrams
from tests.building import read_table
from tests.comparing import collect_column, collect_records
from tests.llm.texts import EDGE_CASE_TEXTS

SYLLABLES = {"aa": "ka ki ta na", "bb": "ko ki to nu", "cc": "ша ки то ну"}
SHARED_SYLLABLES = "ma le so ri ka ko ta to na nu".split()


def generate_labeled_texts(num_texts, num_words, seed=0):
    rng = Random(seed)
    languages = rng.choices(list(SYLLABLES), k=num_texts)
    pools = [SYLLABLES[language].split() + SHARED_SYLLABLES for language in languages]
    texts = [
        " ".join("".join(rng.choices(pool, k=2)) for _ in range(num_words))
        for pool in pools
    ]
    return list(zip(range(num_texts), texts, languages))


def predict_languages(docs_df, model):
    return collect_column(
        identify_language(docs_df, model).orderBy("doc_id"), "language"
    )


def test_hashed_ngram_counts_match_exact_counts():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "12 !? ́",
        "हिन्दी abab ABAB,,abab",
    ]
    actual = CharacterNgrams(bits=30).counts(pa.array(texts))
    for text, start, end in zip(texts, actual.bounds, actual.bounds[1:]):
        words = regex.findall(
            r"[\p{L}\p{M}]+", unicodedata.normalize("NFC", text.lower())
        )
        normalized = f" {' '.join(words)} " if regex.search(r"\p{L}", text) else ""
        counts = Counter(
            normalized[i : i + size]
            for size in (1, 2, 3, 4)
            for i in range(len(normalized) - size + 1)
        )
        assert sorted(actual.value[start:end]) == sorted(counts.values())


def test_weights_match_dense_ftrl_reference(documents):
    rows = generate_labeled_texts(20, 6)
    ngrams = CharacterNgrams(bits=12)
    config = TrainingConfig(
        ngrams,
        calibrate_every=99,
        batches=1,
        epochs=3,
        learning_rate=0.5,
        l1_penalty=0.2,
    )
    model = fit_language_model(documents(rows + rows[:5]), "source", config)

    sparse_counts = ngrams.counts(pa.array([text for _, text, _ in rows]))
    counts = np.zeros((len(rows), 2**12))
    counts[sparse_counts.per_entry(np.arange(len(rows))), sparse_counts.feature] = (
        sparse_counts.value
    )
    idf = np.log(26 / ((counts > 0).sum(axis=0) + (counts[:5] > 0).sum(axis=0) + 1)) + 1
    x = (np.log(np.maximum(counts, 1)) + (counts > 0)) * idf
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    one_hot_labels = np.array(
        [[label == language for language in SYLLABLES] for _, _, label in rows]
    )
    z, n, w = np.zeros((3, 2**12, 3))
    for _ in range(3):
        g = x.T @ (
            np.exp(x @ w) / np.exp(x @ w).sum(axis=1, keepdims=True) - one_hot_labels
        )
        z = z + g - (np.sqrt(n + g * g) - np.sqrt(n)) / 0.5 * w
        n = n + g * g
        w = np.where(
            np.abs(z) <= 0.2,
            0,
            -(z - np.sign(z) * 0.2) / ((0.1 + np.sqrt(n)) / 0.5 + 0.1),
        )

    for (features, weights), expected in zip(model.weights, w.T):
        assert features.tolist() == np.flatnonzero(expected).tolist()
        assert weights == pytest.approx(expected[features], abs=1e-5)
        assert 0 < len(features) < counts.any(axis=0).sum()


def test_identifies_language_of_held_out_documents(spark, data_dir):
    docs_by_id = {row["doc_id"]: row for row in read_table(data_dir, "documents")}
    predictions = collect_records(queries.language_id(spark, data_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(docs_by_id)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in predictions
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert (
        mean(
            row["lang_pred"] == docs_by_id[row["doc_id"]]["lang"]
            for row in predictions
            if row["held_out"]
        )
        >= 0.98
    )


def test_scores_are_calibrated_on_ambiguous_texts(documents):
    model = fit_language_model(
        documents(generate_labeled_texts(4000, 4)),
        "source",
        TrainingConfig(batches=6, epochs=1),
    )
    test_rows = generate_labeled_texts(2000, 4, seed=1)
    predictions = predict_languages(documents(test_rows), model)
    accuracy = mean(
        row["lang"] == label for row, (_, _, label) in zip(predictions, test_rows)
    )
    assert 0.6 < accuracy < 0.95 and model.temperature != 1
    assert mean(row["score"] for row in predictions) == pytest.approx(
        accuracy, abs=0.05
    )


def test_training_sample_is_capped_per_language_and_depends_only_on_texts(
    documents, monkeypatch
):
    samples, original_fn = [], language_id._deal
    monkeypatch.setattr(
        language_id,
        "_deal",
        lambda texts, sample: samples.append(sample) or original_fn(texts, sample),
    )
    docs_df = documents(
        generate_labeled_texts(600, 10) + [(None, "rare words", "dd")] * 50
    )
    config = TrainingConfig(max_texts_per_language=20, batches=2, epochs=1)
    shuffled_df = docs_df.repartition(7).withColumn("doc_id", F.lit(None))
    model, shuffled_model = (
        fit_language_model(df, "source", config) for df in (docs_df, shuffled_df)
    )
    assert Counter(collect_column(samples[0], "language")) == {
        0: 20,
        1: 20,
        2: 20,
        3: 1,
    }
    assert predict_languages(docs_df.dropna(), model) == predict_languages(
        docs_df.dropna().repartition(2), shuffled_model
    )
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(docs_df, "source", TrainingConfig(max_languages=3))


def test_handles_texts_without_letters_ties_and_long_texts(documents):
    train_rows = [
        (1, "шаки тону", "cc"),
        (2, "kaki tana", "aa"),
        (3, None, "bb"),
        (4, "kaki kaki", None),
    ]
    model = fit_language_model(documents(train_rows), "source")
    predictions = predict_languages(
        documents([None, "", "12 ?! 😀", "ШАКИ " * 500_000, "tana"]), model
    )
    assert [row["lang"] for row in predictions] == ["und", "und", "und", "cc", "aa"]
    assert [row["score"] for row in predictions[:3]] == [0, 0, 0]

    tied_model = fit_language_model(
        documents([(1, "same", "zz"), (2, "same", "yy")]), "source"
    )
    assert predict_languages(documents(["same"]), tied_model) == [
        {"lang": "yy", "score": pytest.approx(0.5)}
    ]
    untrained_model = fit_language_model(documents(["no label"]), "source")
    assert predict_languages(documents(["words"]), untrained_model) == [
        {"lang": "und", "score": 0}
    ]
