"""Top-N per group, global row numbering and substring search."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceflow.functions.columns import ColumnOrName
from priceflow.runtime import materialize

MAX_NGRAM_LENGTH = 6


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_as: str = "position",
) -> DataFrame:
    """Return the first `n` rows per key by `order`, ranked from 1. Spark limits each group before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_as, rank).filter(F.col(rank_as) <= n)


def add_global_row_number(
    rows: DataFrame, order: Sequence[ColumnOrName], rank_as: str = "position"
) -> DataFrame:
    """Add a global 1-based row number without moving all rows to a single partition.

    Rows are range-partitioned and numbered within each partition. Only the per-partition counts are
    collected to the driver, to compute each partition's offset.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    row_counts = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0))
        ),
        initial=0,
    )
    offset = F.lit(list(offsets))[F.col("_range")]
    local_row_number = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return partitioned.withColumn(rank_as, offset + local_row_number).drop("_range")


def substring_join(
    terms: DataFrame, term_col: str, entries: DataFrame, text_col: str
) -> DataFrame:
    """Join terms to the entries whose text contains them, adding the 1-based position as `match_at`.

    Entries are indexed by all their n-grams of up to six characters, including the empty string. An
    equi-join on each term's prefix finds candidates, which are then checked against the full term.
    """
    ngrams = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text_col), F.lit(1))),
        lambda start: F.transform(
            F.sequence(F.lit(0), F.lit(MAX_NGRAM_LENGTH)),
            lambda length: F.substring(text_col, start, length),
        ),
    )
    index = materialize(
        entries.withColumn("_piece", F.explode(F.array_distinct(F.flatten(ngrams)))),
        "index",
    )
    return (
        terms.withColumn("_piece", F.substring(term_col, 1, MAX_NGRAM_LENGTH))
        .join(index, "_piece")
        .withColumn("match_at", F.instr(text_col, F.col(term_col)))
        .filter("match_at > 0")
        .drop("_piece")
    )
