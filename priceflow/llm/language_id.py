"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled texts. Weights are trained in mini-batches with follow-the-
regularised-leader (FTRL; McMahan et al., 2013): tasks sum the gradients of their texts, and the driver, which holds
only the model, applies the update. The elastic-net penalty leaves most weights at exactly zero, and only non-zero
weights are broadcast. Finally, temperature scaling on a holdout set calibrates the scores as probabilities.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.iteration import add_up, to_block_rdd, broadcast_model
from priceflow.llm import arrays
from priceflow.llm.corpus import join_lookup, save_step, text_or_empty
from priceflow.llm.ngrams import CharacterNgrams, SparseRows
from priceflow.operators.ranking import add_global_row_number
from priceflow.runtime import create_scratch_dir

UNDETERMINED = "und"

_CALIBRATION_BATCH = -1
_TEMPERATURES = np.geomspace(1 / 16, 16, 129)
# One (feature indices, values) pair per language.
_SparseColumns = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    At most `max_texts_per_language` distinct texts are sampled per language, and every `calibrate_every`th is held
    out for calibration. The driver holds two values per feature and language, so `max_languages` bounds its memory.
    """

    ngrams: CharacterNgrams = CharacterNgrams()
    max_texts_per_language: int = 2_000
    max_languages: int = 256
    calibrate_every: int = 10
    batches: int = 12
    epochs: int = 2
    learning_rate: float = 1.0
    rate_smoothing: float = 0.1
    l1_penalty: float = 0.01
    l2_penalty: float = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `weights` holds each language's non-zero weights as (feature indices, values)."""

    ngrams: CharacterNgrams
    languages: list[str]
    idf: np.ndarray
    weights: _SparseColumns
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
        """Return the TF-IDF vectors for a block of texts and one row of logits per text."""
        vectors = self.ngrams.tf_idf(texts, self.idf)
        logits = np.empty((len(texts), len(self.languages)))
        dense_weights = np.zeros(self.ngrams.features, np.float32)
        for language_index, (features, weights) in enumerate(self.weights):
            dense_weights[features] = weights
            logits[:, language_index] = vectors.row_sums(
                vectors.value * dense_weights.take(vectors.feature)
            )
            dense_weights[features] = 0
        return vectors, logits / self.temperature


def fit_language_model(
    docs: DataFrame, label: str = "lang", config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language classifier on the full text of rows with a non-null `label` column.

    Only the text and label are read. Sampling is stratified by language and uses a hash of both, so the model does not
    depend on row order or partitioning, and common languages cannot displace rare ones. Duplicate texts are fitted
    once but all count towards the document frequencies. With no labelled rows, the model has no languages.
    """
    labelled = docs.select(
        F.col(label).cast("string").alias("label"), text_or_empty().alias("text")
    ).dropna()
    labelled = labelled.withColumn("draw", F.xxhash64("label", "text"))
    hashes_df = save_step(labelled.drop("text").distinct(), "labelled-texts")
    label_counts = dict(
        hashes_df.groupBy("label").count().take(config.max_languages + 1)
    )
    if len(label_counts) > config.max_languages:
        raise ValueError(
            f"{label} has more than max_languages = {config.max_languages} values"
        )

    empty_weights = np.zeros(0, np.int32), np.zeros(0, np.float32)
    model = LanguageModel(
        config.ngrams,
        sorted(label_counts),
        _compute_idf(labelled, config.ngrams),
        [empty_weights] * len(label_counts),
    )
    if not label_counts:
        return model
    batches = _deal(labelled, _sample_training_batches(hashes_df, label_counts, config))
    holdout_df = batches.pop(_CALIBRATION_BATCH, None)
    model = _fit_ftrl(model, [*batches.values()] * config.epochs, config)
    return model if holdout_df is None else _calibrate_temperature(model, holdout_df)


def identify_language(
    docs: DataFrame, model: LanguageModel, output: str = "language"
) -> DataFrame:
    """Add the most likely `lang` for each full text and its calibrated probability as `score`, without a shuffle.

    Texts that are null or have no letters are `UNDETERMINED` with a score of 0, as is every text if the model has no
    languages. Ties go to the first language in code point order. Only the text is read, so null ids and duplicate
    rows have no effect. Memory grows only with the longest text, at about 70 bytes per character.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def predict(texts: pa.Array) -> pa.Array:
        vectors, logits = model_broadcast.value.logits(texts)
        probs = np.zeros((len(texts), logits.shape[1] + 1))
        probs[:, 1:] = (
            np.exp(_log_softmax(logits)) * (np.diff(vectors.bounds) > 0)[:, None]
        )
        labels = pa.array([UNDETERMINED, *model_broadcast.value.languages])
        return arrays.to_struct_array(
            lang=labels.take(probs.argmax(axis=1)), score=probs.max(axis=1)
        )

    return docs.withColumn(
        output, arrays.text_udf(predict, "lang string, score double")(text_or_empty())
    )


def _compute_idf(labelled: DataFrame, ngrams: CharacterNgrams) -> np.ndarray:
    """Compute smoothed inverse document frequencies, pre-aggregating counts in each task before the shuffle."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(ngrams.features + 1, np.int64)
        for block in (block for batch in batches for block in _iter_text_blocks(batch)):
            np.add.at(doc_freqs, ngrams.counts(block["text"]).feature, 1)
            doc_freqs[-1] += len(block)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    counts_df = (
        labelled.select("text")
        .mapInArrow(count_doc_freqs, "feature long, texts long")
        .groupBy("feature")
        .sum("texts")
    )
    features, counts = counts_df.toArrow().columns
    doc_freqs = np.zeros(ngrams.features + 1)
    doc_freqs[features.to_numpy()] = counts.to_numpy()
    return (np.log((doc_freqs[-1] + 1) / (doc_freqs[:-1] + 1)) + 1).astype(np.float32)


def _sample_training_batches(
    hashes_df: DataFrame, label_counts: dict[str, int], config: TrainingConfig
) -> DataFrame:
    """Sample each language's smallest hashes, adding its index as `language` and assigning `batch` round-robin."""
    language_index = (
        F.array_position(F.lit(sorted(label_counts)), F.col("label")).cast("int") - 1
    )
    label_count = F.lit([float(label_counts[name]) for name in sorted(label_counts)])[
        F.col("language")
    ]
    # Pre-filter by hash so that the sort handles little more than the final sample.
    is_candidate = (
        F.col("draw") / 2.0**64 + 0.5
    ) * label_count < 1.2 * config.max_texts_per_language + 100
    numbered_df = add_global_row_number(
        hashes_df.withColumn("language", language_index).filter(is_candidate),
        ["language", "draw"],
    )
    offsets_df = numbered_df.groupBy("language").agg(F.min("position").alias("start"))
    ranked_df = join_lookup(numbered_df, offsets_df, "language").withColumn(
        "rank", F.col("position") - F.col("start") + 1
    )
    batch = F.expr(
        f"if(rank % {config.calibrate_every} = 0, {_CALIBRATION_BATCH}, rank % {config.batches}) as batch"
    )
    sampled_df = ranked_df.filter(F.col("rank") <= config.max_texts_per_language)
    return save_step(sampled_df.select("draw", "language", batch), "sample")


def _deal(labelled: DataFrame, sample: DataFrame) -> dict[int, DataFrame]:
    """Return the sampled texts by batch, partitioned on disk so that each step reads only its batch, on all cores."""
    spark = labelled.sparkSession
    texts = (
        join_lookup(labelled, sample, "draw")
        .select("batch", "language", "text")
        .distinct()
    )
    scratch_dir = create_scratch_dir(spark, "batches")
    texts.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        scratch_dir, "append", partitionBy="batch"
    )
    stored_df = spark.read.schema(texts.schema).parquet(scratch_dir)
    batch_ids = sorted(
        batch_id for (batch_id,) in sample.select("batch").distinct().collect()
    )
    return {
        batch_id: stored_df.filter(F.col("batch") == batch_id).drop("batch")
        for batch_id in batch_ids
    }


def _fit_ftrl(
    model: LanguageModel, batches: list[DataFrame], config: TrainingConfig
) -> LanguageModel:
    """Train with FTRL: after each batch, solve for the weights that minimise the regularised loss so far."""
    linear_accum, squared_accum = np.zeros(
        (2, len(model.languages), model.ngrams.features)
    )

    def solve_weights(
        linear_accum: np.ndarray, squared_accum: np.ndarray
    ) -> np.ndarray:
        denominator = (
            config.rate_smoothing + np.sqrt(squared_accum)
        ) / config.learning_rate + config.l2_penalty
        return (
            np.clip(linear_accum, -config.l1_penalty, config.l1_penalty) - linear_accum
        ) / denominator

    for batch in batches:
        features, gradient = _aggregate_blocks(
            batch, model, _compute_gradient, _sum_sparse_gradients
        )
        prev_squared = squared_accum[:, features]
        sigma = (
            np.sqrt(prev_squared + gradient**2) - np.sqrt(prev_squared)
        ) / config.learning_rate
        linear_accum[:, features] += gradient - sigma * solve_weights(
            linear_accum[:, features], prev_squared
        )
        squared_accum[:, features] += gradient**2
        dense_weights = map(solve_weights, linear_accum, squared_accum)
        model = replace(
            model,
            weights=[
                (np.int32(np.flatnonzero(row)), np.float32(row[row != 0]))
                for row in dense_weights
            ],
        )
    return model


def _compute_gradient(
    model: LanguageModel, block: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's active features and the log loss gradient for each language and feature."""
    vectors, logits = model.logits(block["text"])
    errors = np.exp(_log_softmax(logits))
    errors[np.arange(len(block)), block["language"].to_numpy()] -= 1
    features, inverse_indices = np.unique_inverse(vectors.feature)
    # Round to multiples of a power of two so that sums are exact and independent of order.
    terms = (
        np.rint(vectors.value * vectors.per_entry(error) * 2**30) / 2**30
        for error in errors.T
    )
    return features, np.array(
        [np.bincount(inverse_indices, term) for term in terms], float
    )


def _sum_sparse_gradients(
    *parts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    features = np.sort(np.concatenate([part_features for part_features, _ in parts]))
    features = features[arrays.run_start_mask(features)]
    sums = np.zeros((len(parts[0][1]), len(features)))
    for part_features, values in parts:
        sums[:, np.searchsorted(features, part_features)] += values
    return features, sums


def _calibrate_temperature(
    model: LanguageModel, holdout_df: DataFrame
) -> LanguageModel:
    """Choose the temperature that minimises log loss on the holdout set.

    As in Platt scaling, labels are smoothed according to the sample size. A small holdout set with no errors
    would otherwise drive every score to 1.
    """
    count, true_label_loss, all_labels_loss = _aggregate_blocks(
        holdout_df, model, _compute_calibration_losses, np.add
    )
    return replace(
        model,
        temperature=float(
            _TEMPERATURES[np.argmin(count * true_label_loss + all_labels_loss)]
        ),
    )


def _compute_calibration_losses(
    model: LanguageModel, block: pa.RecordBatch
) -> np.ndarray:
    """Return, per temperature, the text count, the true-label log loss, and the log loss summed over all labels."""
    _, logits = model.logits(block["text"])
    true_label_indices = np.arange(len(block)), block["language"].to_numpy()
    losses = (-_log_softmax(logits / temperature) for temperature in _TEMPERATURES)
    return np.array(
        [(len(block), loss[true_label_indices].sum(), loss.sum()) for loss in losses]
    ).T


def _aggregate_blocks(
    texts: DataFrame, model: LanguageModel, measure: Callable, combine: Callable
) -> object:
    """Broadcast the model, apply `measure` to each block of texts, and reduce the results with `combine`."""
    model_broadcast = broadcast_model(texts.sparkSession, model)
    try:
        return add_up(
            to_block_rdd(
                texts,
                partial(_map_text_blocks, measure, model_broadcast),
                arrays.BLOCK_BYTES,
            ),
            combine,
        )
    finally:
        model_broadcast.destroy()


def _map_text_blocks(
    measure: Callable, model: Broadcast, batch: pa.RecordBatch
) -> Iterator[object]:
    return (measure(model.value, block) for block in _iter_text_blocks(batch))


def _iter_text_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for row_slice in arrays.blocks(arrays.to_text_buffer(batch["text"]).bounds)
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
