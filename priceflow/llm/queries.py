"""Queries that run each operator on a folder's full `documents` or `embeddings` table and return a compact report."""

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from priceflow.functions.columns import alias_columns, explode_non_null
from priceflow.llm import (
    byte_pairs,
    classifier,
    clustering,
    licenses,
    mixing,
    vectors,
    whitening,
)
from priceflow.llm.corpus import read_table, save_step
from priceflow.llm.exact_dedup import mark_exact_copies
from priceflow.llm.language_id import fit_language_model, identify_language
from priceflow.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES
from priceflow.llm.minhash import SimilarityConfig
from priceflow.llm.near_dedup import mark_near_copies
from priceflow.llm.quality_rules import apply_quality_rules
from priceflow.llm.substring_dedup import remove_repeated_passages
from priceflow.llm.suffix_dedup import remove_repeated_bytes

SOURCE_WEIGHTS = (1, 2, 3)
RANK_FILE = "byte_bpe_50k.tiktoken"


def load_default_vocabulary() -> byte_pairs.Vocabulary:
    """Load the BPE ranks from the directory given by the TOKENIZER_DIR environment variable."""
    return byte_pairs.Vocabulary.read(Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE)


def _fields(df: DataFrame) -> DataFrame:
    return df.select("doc_id", "found.*")


def _select_report_columns(
    df: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    return df.select("doc_id", *columns, *alias_columns(derived))


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _try_cast_long(number: int) -> Column:
    """Return `number` as a long literal, or null if it overflows 64 bits."""
    return F.lit(number if abs(number) < 2**63 else None).cast("long")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licences detected in each document. The `base` columns count only licence family name matches."""
    results = _fields(
        licenses.scan_licenses(
            read_table(spark, folder), NAME_TEMPLATES + NOTICE_TEMPLATES, output="found"
        )
    )
    name_matches = F.filter(
        "matches", lambda match: match["template"] < len(NAME_TEMPLATES)
    )
    return _select_report_columns(
        results,
        "n_words",
        n_base=F.size(name_matches).cast("long"),
        first_word=F.array_min(name_matches["start"]),
        last_word=F.array_max(name_matches["start"]),
        base_labels=F.array_join(
            F.sort_array(F.array_distinct(name_matches["label"])), ","
        ),
        labels=F.array_join("labels", ","),
        score=F.col("score"),
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated spans of 400+ bytes; report removal counts and a digest of each document's remaining text."""
    results = _fields(
        remove_repeated_bytes(read_table(spark, folder), min_length=400, output="found")
    )
    n_spans = F.size("spans").cast("long")
    return _select_report_columns(
        results,
        "n_bytes",
        "n_removed",
        n_spans=n_spans,
        kept_sha256=F.sha2("remaining", 256),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen 13-word spans; report removal counts and a digest of each document's remaining text."""
    results = _fields(
        remove_repeated_passages(
            read_table(spark, folder), window_words=13, output="found"
        )
    )
    return _select_report_columns(
        results, "n_words", "n_removed", kept_sha256=F.sha2("text", 256)
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using a Jaccard threshold of 0.8 on word bigrams."""
    similarity = SimilarityConfig(shingle_words=2, min_percent=80)
    return _fields(
        mark_near_copies(read_table(spark, folder), similarity, output="found")
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's exact-duplicate group, marking the largest id in each group as kept."""
    results = _fields(
        mark_exact_copies(read_table(spark, folder), keep="largest", output="found")
    )
    return results.withColumnRenamed("digest", "text_sha256")


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 20% `held_out` split."""
    docs = read_table(spark, folder)
    held_out = _is_holdout()
    labels = (
        read_table(spark, folder, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    results = _fields(
        classifier.score_quality(
            docs, classifier.fit_quality_model(docs, labels), 0.3, output="found"
        )
    )
    return _select_report_columns(
        results,
        held_out=held_out,
        score=F.col("score"),
        predicted=F.col("kept").cast("int"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, folder)
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    planned = mixing.plan_mix(docs, weights, share=1.0, max_copies=3, output="found")
    return _select_report_columns(
        _fields(planned), "size", "source_size", "target", "taken", "copies"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's token count, with digests of the token ids and the decoded bytes."""
    docs = read_table(spark, folder)
    results = _fields(
        byte_pairs.encode(
            docs, load_default_vocabulary(), decode_again=True, output="found"
        )
    )
    return _select_report_columns(
        results,
        n_tokens=F.size("ids").cast("long"),
        ids_sha256=F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256),
        decoded_sha256=F.sha2("decoded", 256),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    return _fields(apply_quality_rules(read_table(spark, folder), output="found")).drop(
        "ngram_coverage"
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the texts or labels of the 20% `held_out` split."""
    docs = read_table(spark, folder)
    held_out = _is_holdout()
    results = _fields(
        identify_language(
            docs, fit_language_model(docs.filter(~held_out)), output="found"
        )
    )
    return _select_report_columns(
        results, held_out=held_out, lang_pred=F.col("lang"), score=F.col("score")
    )


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Report each valid embedding's whitened coordinates on the top eight principal components.

    Embeddings are quantized in steps of 1/1024. `deviation` is the squared distance from the mean, scaled by the
    square of the vector count `n` to make it an exact integer. It is null if it overflows 64 bits.
    """
    embeddings = read_table(spark, folder, "embeddings")
    quantized = vectors.quantize("embedding", 1024, 100_000)
    model = whitening.fit_whitening(embeddings, 8, quantized)

    def scale_and_centre(value: Column, total: Column) -> Column:
        return F.try_subtract(F.try_multiply(value, _try_cast_long(model.rows)), total)

    centred = F.zip_with(
        quantized,
        F.array(*[_try_cast_long(int(total)) for total in model.sums]),
        scale_and_centre,
    )
    deviation = F.aggregate(
        centred, _try_cast_long(0), lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )
    transformed = whitening.whiten(embeddings, model, quantized, output="found")
    whitened = save_step(
        transformed.select("vec_id", deviation.alias("deviation"), "found"), "whitened"
    )
    return whitened.select(
        "*", F.posexplode("found").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        _try_cast_long(model.rows).alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("place")]
        .alias("explained"),
        F.lit(whitening.identity_error(whitened, len(model.components), "found")).alias(
            "identity_error"
        ),
    )


def centroid_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Report each valid embedding's k-means cluster and a digest of its centroid.

    Uses 40 clusters and five iterations, with embeddings quantized in steps of 1/256.
    """
    embeddings = read_table(spark, folder, "embeddings")
    quantized = vectors.quantize("embedding", 256)
    model = clustering.fit_kmeans(
        embeddings, dimensions=64, clusters=40, rounds=5, seed=2, vector=quantized
    )
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in model.centroids
    ]
    assignments = clustering.assign_clusters(
        embeddings, model, quantized, output="found"
    )
    cluster = F.col("found.cluster")
    return assignments.select(
        "vec_id", explode_non_null("found").alias("found")
    ).select(
        "vec_id",
        "found.*",
        F.array(*map(_try_cast_long, model.inertias))
        .cast("array<long>")[cluster]
        .alias("cluster_inertia"),
        _try_cast_long(sum(model.inertias)).alias("inertia"),
        F.lit(digests).cast("array<string>")[cluster].alias("centroid_sha256"),
    )
