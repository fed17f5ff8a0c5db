"""Pipeline from raw documents to training tokens: quality filtering, exact and near deduplication, mixing and BPE.

Each stage takes `(spark, docs, sf_dir)`. All but the last return rows of `docs` and preserve its schema,
including any extra columns. Empty input produces empty output. Texts are never truncated, so task memory grows with
the longest text read. Duplicate rows get the same quality result, collapse to one row in either deduplication
stage, and are otherwise treated as separate documents.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceflow.llm import byte_pairs, mixing
from priceflow.llm.corpus import (
    unique_column_name,
    filter_deduplicated_rows,
    read_table,
    save_step,
    text_or_empty,
)
from priceflow.llm.exact_dedup import mark_exact_copies
from priceflow.llm.minhash import SimilarityConfig
from priceflow.llm.near_dedup import mark_near_copies
from priceflow.llm.quality_rules import apply_quality_rules
from priceflow.llm.queries import SOURCE_WEIGHTS, load_default_vocabulary


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, too repetitive or too symbol-heavy."""
    quality_col = unique_column_name(docs, "quality")
    return (
        apply_quality_rules(docs, output=quality_col)
        .filter(F.col(quality_col)["kept"])
        .drop(quality_col)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return filter_deduplicated_rows(docs, partial(mark_exact_copies, keep="largest"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% five-word shingle similarity). Texts with no words are kept."""
    return filter_deduplicated_rows(
        docs,
        partial(
            mark_near_copies,
            similarity=SimilarityConfig(shingle_words=5, min_percent=80),
        ),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to cyclic weights of 1, 2, 3, with at most three copies per row. A null source sorts last."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and a round-trip decoding check for every row, including duplicates. Null text has no tokens."""
    encoded = byte_pairs.encode(
        docs, load_default_vocabulary(), decode_again=True, output="tokens"
    )
    return encoded.select(
        "doc_id",
        "source",
        "tokens.ids",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        (F.col("tokens.decoded") == text_or_empty().cast("binary")).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Each stage reads the previous stage's Parquet output."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = save_step(stage(spark, docs, sf_dir), name)
    return docs
