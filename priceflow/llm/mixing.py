"""Mix sources to target weights using systematic sampling.

Each document gets an interval in its source's cumulative sum of expected copies. The intervals are shifted
by one random offset per source, and a document is sampled once for every integer in its interval. Documents
are ordered by size, so a source's sampled word count differs from its target by at most the size of its
longest document.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceflow.functions.columns import named_struct
from priceflow.llm import arrays
from priceflow.llm.corpus import doc_id, unique_column_name, save_step, text_or_empty
from priceflow.operators.ranking import add_global_row_number

# Expected copies use fixed-point units of 2**-26, so prefix sums are exact regardless of summation order.
_FRACTION_BITS = 26


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning `cycle` round-robin to sources in code point order, nulls last."""
    sources = add_global_row_number(
        docs.select("source").distinct(), [F.col("source").asc_nulls_last()]
    )
    cycle_idx = ((F.col("position") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source", F.lit([float(weight) for weight in cycle])[cycle_idx].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    output: str = "mix",
) -> DataFrame:
    """Compute each document's number of copies in a mix of `share` times the corpus word count.

    `docs` must have a `source` column, and `weights` must have `source` and `weight`. The word budget is split
    across sources by weight. Each target is capped at `max_copies` times the source size, and the excess is
    redistributed to the other sources. The output struct contains `size` (word count), `source_size`, `target`,
    `copies` and `taken` (`copies * size`).

    Null is treated as a regular source. Sources with no words or no positive weight contribute nothing.
    Null text has size 0, and duplicate rows are sampled as separate documents. The result depends only on the
    rows and the seed, not on row order or partitioning: ties in size are broken by a hash of seed, id and text.
    A very long text only needs a word count, but it limits how closely its source can match the target.
    """
    size_col, hash_col, block_col, offsets_col, end_col = (
        unique_column_name(docs, f"{output}_{name}")
        for name in "size draw block line end".split()
    )
    # A block holds documents with the same source and size. Salting (`lane`) keeps blocks small without creating too many.
    n_salts = math.isqrt(docs.count()) // 16 + 1
    keyed = docs.withColumns(
        {
            size_col: arrays.text_udf(_count_words, "long")(text_or_empty()),
            hash_col: F.xxhash64(F.lit(seed), doc_id(), text_or_empty()),
        }
    ).withColumn(
        block_col,
        named_struct(
            source=F.struct("source"),
            size=F.col(size_col),
            lane=F.pmod(hash_col, F.lit(n_salts)),
        ),
    )

    blocks = save_step(
        keyed.groupBy(F.col(block_col).alias("block"))
        .count()
        .select("block.*", "count"),
        "blocks",
    )
    block_offsets = _compute_block_offsets(
        blocks, _compute_source_targets(blocks, weights, share, max_copies), seed
    ).select(
        F.struct("source", "size", "lane").alias(block_col),
        F.struct("source_size", "target", "rate", "start").alias(offsets_col),
    )
    rate = F.col(offsets_col)["rate"]
    copies = F.shiftright(end_col, _FRACTION_BITS) - F.shiftright(
        F.col(end_col) - rate, _FRACTION_BITS
    )
    plan = named_struct(
        size=F.col(size_col),
        source_size=F.col(offsets_col)["source_size"],
        target=F.col(offsets_col)["target"],
        copies=copies.cast("int"),
        taken=copies * F.col(size_col),
    )
    # Rows in a block share a sampling rate, so row numbers give the prefix sums. The join reuses the window's shuffle
    # only if the join key has exactly the same type on both sides, including field nullability.
    type_aligned = keyed.withColumn(
        block_col, F.col(block_col).cast(block_offsets.schema[block_col].dataType)
    )
    ranked = type_aligned.withColumn(
        end_col, F.row_number().over(Window.partitionBy(block_col).orderBy(hash_col))
    )
    cumulative = ranked.join(block_offsets, block_col).withColumn(
        end_col, F.col(offsets_col)["start"] + rate * F.col(end_col)
    )
    return cumulative.withColumn(output, plan).drop(
        size_col, hash_col, block_col, offsets_col, end_col
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with as many copies of each row of `docs` as `plan_mix` assigns."""
    plan_col = unique_column_name(docs, "mix")
    planned = plan_mix(docs, weights, share, max_copies, seed, plan_col)
    return planned.withColumn(
        plan_col, F.explode(F.array_repeat(F.lit(0), F.col(plan_col)["copies"]))
    ).drop(plan_col)


def _count_words(column: pa.Array) -> pa.Array:
    return pa.array(np.diff(arrays.split_words(arrays.to_text_buffer(column)).bounds))


def _compute_source_targets(
    blocks: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Return each source's size, target word count and sampling `rate` (fixed-point expected copies per document)."""
    source_weights = weights.groupBy(F.struct("source").alias("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sizes = blocks.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_copies)
    weighted = sizes.join(source_weights, "source", "left").withColumn(
        "weight", F.greatest(weight, F.lit(0.0))
    )
    sources = save_step(weighted, "sources")

    # Water-filling: increase the words per unit of weight until no additional source reaches its cap.
    words_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = weight * words_per_weight < cap
        total_words, capped_words, uncapped_weight, n_uncapped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(~is_uncapped, cap)),
            F.sum(F.when(is_uncapped, weight)),
            F.count_if(is_uncapped),
        ).first()
        if n_uncapped == prev_n_uncapped or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight,
            (share * total_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_n_uncapped = n_uncapped

    target = F.least(weight * words_per_weight, cap)
    rate = F.round(
        F.try_divide(target, F.col("source_size")) * 2**_FRACTION_BITS
    ).cast("long")
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        F.coalesce(rate, F.lit(0)).alias("rate"),
    )


def _compute_block_offsets(
    blocks: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Compute each block's `start`: its source's random offset plus the length of smaller sizes and earlier salts."""
    with_length = blocks.join(targets, "source").withColumn(
        "length", F.col("count") * F.col("rate")
    )
    by_size = with_length.groupBy("source", "size").agg(F.sum("length").alias("length"))
    size_offsets = by_size.select(
        "source",
        "size",
        _cumulative_length_before("source", order="size").alias("size_start"),
    )
    random_offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(2**_FRACTION_BITS))
    start = (
        random_offset
        + F.col("size_start")
        + _cumulative_length_before("source", "size", order="lane")
    )
    return with_length.join(size_offsets, ["source", "size"]).withColumn("start", start)


def _cumulative_length_before(*keys: str, order: str) -> Column:
    return F.sum("length").over(Window.partitionBy(*keys).orderBy(order)) - F.col(
        "length"
    )
