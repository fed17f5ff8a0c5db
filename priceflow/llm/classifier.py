"""Document quality classifier using gradient-boosted trees over language-agnostic text features."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.llm import arrays
from priceflow.llm.boosted_trees import BoostingParams, Forest, fit_forest
from priceflow.llm.corpus import doc_id, row_key, save_step, text_or_empty
from priceflow.llm.quality_rules import SYMBOLS, RepetitionStats

_BYTE_CLASSES = {
    "small_letters": string.ascii_lowercase.encode(),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "symbols": SYMBOLS,
    "brackets": b"()[]{}",
    "spaces": string.whitespace.encode(),
    "non_ascii": bytes(range(128, 256)),
}
_NGRAM_SIZES = [1, 2, 3, 5, 10]
FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "other_bytes",
    "words",
    "word_length",
    "word_length_spread",
    "long_words",
    "capitalised_words",
    "words_ending_in_a_letter",
    "words_per_line",
    "duplicate_lines",
    "line_coverage",
    *(f"coverage_{length}" for length in _NGRAM_SIZES),
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train the quality classifier on `labels`, which has `doc_id` and a `label` of 0 or 1.

    At most `max_training_rows` labelled documents are sampled by a hash of their ids; only their features are
    collected to the driver. Null ids and labels are ignored, multiple labels for one id are averaged, and
    duplicate rows count once. The model does not depend on row order or partitioning.
    """
    valid_labels = labels.filter(doc_id().isNotNull() & F.col("label").isNotNull())
    mean_label = F.avg(F.col("label").cast("double")).alias("label")
    valid_labels = save_step(
        valid_labels.groupBy(doc_id().alias("doc_id")).agg(mean_label), "labels"
    )
    sample_hash = F.pmod(F.xxhash64("doc_id"), F.lit(2**32))
    # The final selection runs in a single task, so pre-filter to keep its input close to the sample size.
    prefiltered = valid_labels.filter(
        sample_hash / 2**32 * valid_labels.count() < 2 * max_training_rows + 100
    )
    sample = prefiltered.orderBy(sample_hash, "doc_id").limit(max_training_rows)

    features_udf = arrays.text_udf(
        lambda column: arrays.matrix_to_list_array(extract_document_features(column)),
        "array<double>",
    )
    labelled = docs.select(doc_id().alias("doc_id"), "text").join(
        F.broadcast(sample), "doc_id"
    )
    with_features = labelled.select(
        row_key().alias("key"),
        "label",
        features_udf(text_or_empty()).alias("statistics"),
    )
    training_set = (
        with_features.dropDuplicates(["key"])
        .orderBy("key.tag", "key.id")
        .limit(max_training_rows)
        .toArrow()
    )
    features = (
        training_set["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_forest(features, training_set["label"].to_numpy(), params)


def score_quality(
    docs: DataFrame, model: Forest, threshold: float = 0.5, output: str = "quality"
) -> DataFrame:
    """Score each document's full text in a single pass, without a shuffle.

    The output struct holds `score`, the probability of label 1, and `kept`, whether the score meets the threshold.
    The score depends only on the text. A null text is scored as an empty one, whose features are all 0.
    Memory usage scales only with the longest text.
    """

    def score(column: pa.Array) -> pa.Array:
        probability = model.probability(extract_document_features(column))
        return arrays.to_struct_array(score=probability, kept=probability >= threshold)

    return docs.withColumn(
        output, arrays.text_udf(score, "score double, kept boolean")(text_or_empty())
    )


def extract_document_features(column: pa.Array) -> np.ndarray:
    """Return one feature row per text, in `FEATURE_NAMES` order. Most are fractions of its bytes, words or lines."""
    texts = arrays.to_text_buffer(column)
    n_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1, np.uint8)
    for class_idx, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_idx
    byte_classes = byte_to_class.take(texts.data)
    counts = np.bincount(
        arrays.owners(texts.bounds) * n_classes + byte_classes,
        minlength=len(column) * n_classes,
    )

    stats = RepetitionStats(texts)
    words, word_lengths = stats.words, stats.chars
    n_words = np.diff(words.bounds)
    word_chars = stats.per_text(word_lengths)
    n_lines, duplicate_lines, duplicate_line_chars = stats.lines()
    uppercase, *other_letters = (
        list(_BYTE_CLASSES).index(name)
        for name in ("capitals", "small_letters", "non_ascii")
    )
    mean_word_length = _safe_ratio(word_chars, n_words)
    return np.column_stack(
        [
            *(
                _safe_ratio(count, np.diff(texts.bounds))
                for count in counts.reshape(-1, n_classes).T
            ),
            n_words,
            mean_word_length,
            np.sqrt(
                np.maximum(
                    _safe_ratio(stats.per_text(word_lengths**2), n_words)
                    - mean_word_length**2,
                    0,
                )
            ),
            _safe_ratio(stats.per_text(word_lengths > 15), n_words),
            _safe_ratio(
                stats.per_text(byte_classes[words.start] == uppercase), n_words
            ),
            _safe_ratio(
                stats.per_text(
                    np.isin(byte_classes[words.end - 1], [uppercase, *other_letters])
                ),
                n_words,
            ),
            _safe_ratio(n_words, n_lines),
            _safe_ratio(duplicate_lines, n_lines),
            _safe_ratio(duplicate_line_chars, word_chars),
            *(
                _safe_ratio(repeated_chars, word_chars)
                for _, (_, repeated_chars) in stats.ngrams(_NGRAM_SIZES)
            ),
        ]
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
