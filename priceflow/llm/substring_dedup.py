"""Deduplicate passages across documents by compacting the corpus's de Bruijn graph.

Each window of `k` words is an edge from the node for its first `k - 1` words to the node for its last `k - 1`,
so a document is a walk. A junction is a node whose occurrences differ in their incoming or outgoing edges.
Junctions are connected by nonbranching paths, and a walk that contains one edge of a path contains them all.
A shared passage therefore takes one row per path and document block rather than one per word.

Only the few candidate junctions are shuffled: each node selects an anchor (a minimizer) from its words, and an
anchor that always occurs in the same context rules out all of its nodes. The texts are shuffled only once,
into buckets, and later results are joined to them without reshuffling the text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.functions.columns import named_struct
from priceflow.llm import arrays
from priceflow.llm.contexts import Occurrences, find_multi_context_positions
from priceflow.llm.corpus import (
    join_results,
    doc_id,
    unique_column_name,
    salted_row_key,
    materialize_bucketed,
    save_step,
    text_or_empty,
)
from priceflow.operators.skew import skew_join_aggregate

# Bytes of text whose anchors or nodes are compared in a single shard.
TEXT_BYTES_PER_SHARD = 2**20
# Bytes of text processed by a single task.
TEXT_BYTES_PER_BUCKET = 16 * 2**20

_BLOCK_SCHEMA = """
    paths array<struct<digest binary, source_id long, source_start long>>,
    walks array<struct<key struct<id long, tag long>, steps array<struct<start long, end long, path int>>>>"""
_RESULT_SCHEMA = """
    n_words long, n_removed long, text string,
    passages array<struct<start long, end long, source_id long, source_start long>>"""
_NO_EDGE = np.uint64(0)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 13, output: str = "passages"
) -> DataFrame:
    """Remove every word in a window of `window_words` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. The output struct contains
    `n_words`, `n_removed`, `text` (the remaining words joined by single spaces) and the removed `passages`.
    Each passage has a word range (end exclusive, possibly overlapping others) and its first occurrence.

    Passages repeated only within one document are kept. Rows with the same id, including duplicate rows,
    are not deduplicated against each other. Rows with a null id are excluded from matching.
    Each text is processed whole in one task, so memory usage grows with the longest text. Words are hashed with
    a new random key on every run, so crafted collisions cannot hide a junction. The key does not affect the result.
    """
    if window_words < 2:
        raise ValueError("window_words must be at least 2")
    key_col = unique_column_name(docs, f"{output}_row")
    total_bytes = docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0
    n_buckets = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        total_bytes // TEXT_BYTES_PER_BUCKET,
    )
    bucketed_docs = materialize_bucketed(
        docs.withColumn(key_col, salted_row_key()), key_col, n_buckets, "texts"
    )
    texts = bucketed_docs.filter(doc_id().isNotNull()).select(
        F.col(key_col).alias("key"), text_or_empty().alias("text")
    )
    junctions = _find_junctions(
        texts, window_words, total_bytes // TEXT_BYTES_PER_SHARD + 1
    )
    passages = _verify_passages(_compact_graph(texts, junctions, window_words))
    remove_udf = arrays.text_udf(_remove_passages, _RESULT_SCHEMA)
    return join_results(
        bucketed_docs,
        F.col(key_col),
        passages,
        output,
        lambda result: remove_udf(text_or_empty(), result["passages"]),
    ).drop(key_col)


def _find_junctions(texts: DataFrame, k: int, n_shards: int) -> DataFrame:
    """Return the positions of each document's branching nodes in the `places` column."""
    hash_key = arrays.generate_hash_key()
    extract_anchors, extract_nodes = (
        partial(fn, k, hash_key) for fn in (_extract_anchors, _extract_node_occurrences)
    )
    candidate_anchors = find_multi_context_positions(
        texts.select("key.*", "text"), extract_anchors, n_shards
    )
    return find_multi_context_positions(
        texts.join(candidate_anchors, "key").select("key.*", "text", "places"),
        extract_nodes,
        n_shards,
    )


def _compact_graph(texts: DataFrame, junctions: DataFrame, k: int) -> DataFrame:
    """Contract nonbranching nodes into paths, returning one row per numbered block of documents.

    Each block contains its distinct `paths`, with their first occurrence in the block, and its `walks` as
    steps that reference those paths. Near-duplicates produce almost one step per word but few distinct paths.
    """
    blocks = texts.join(junctions, "key", "left").mapInArrow(
        partial(_compact_blocks, k), _BLOCK_SCHEMA
    )
    return save_step(
        blocks.withColumn("block", F.monotonically_increasing_id()), "paths"
    )


def _verify_passages(blocks: DataFrame) -> DataFrame:
    """Return each document's `passages` whose content digest matches a passage in an earlier document."""
    paths = blocks.select("block", F.posexplode("paths").alias("path", "seen")).select(
        "block", "path", "seen.*"
    )
    sources = paths.groupBy("digest").agg(
        F.min(F.struct("source_id", "source_start")).alias("source")
    )
    path_sources = skew_join_aggregate(
        paths.select("block", "path", "digest"), sources, ["digest"]
    )
    block_sources = path_sources.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("path", "source"))).alias("sources")
    )

    def to_passage(step: Column) -> Column:
        source = F.col("sources")[step["path"]]["source"]
        source_fields = {name: source[name] for name in ("source_id", "source_start")}
        return named_struct(start=step["start"], end=step["end"], **source_fields)

    def find_duplicates(walk: Column) -> Column:
        passages = F.filter(
            F.transform(walk["steps"], to_passage),
            lambda passage: passage["source_id"] < walk["key"]["id"],
        )
        return named_struct(key=walk["key"], passages=passages)

    duplicates = F.filter(
        F.transform("walks", find_duplicates), lambda walk: F.size(walk["passages"]) > 0
    )
    return save_step(
        blocks.join(block_sources, "block")
        .select(F.inline(duplicates))
        .dropDuplicates(["key"]),
        "passages",
    )


class _WalkBlock:
    """A block of texts represented as graph walks. Positions are word offsets from the start of the block."""

    def __init__(self, column: pa.Array, k: int, hash_key: int):
        texts = arrays.to_text_buffer(column)
        start, end, self.bounds = arrays.split_words(texts)
        self.rolling = arrays.RollingHash(
            arrays.hash_ranges(texts.data, start, end, hash_key)
        )
        n_words = np.diff(self.bounds)
        self.node_bounds = arrays.lengths_to_offsets(
            np.where(n_words >= k, n_words - k + 2, 0)
        )
        self.nodes = arrays.ranges(self.bounds[:-1], np.diff(self.node_bounds))
        self.choices = k - k // 2
        self.anchor_hashes = self.rolling.windows(k // 2)
        self.anchor_of_node = arrays.minimizers(self.anchor_hashes, self.choices)[
            self.nodes
        ]


def _extract_anchors(k: int, hash_key: int, block: pa.RecordBatch) -> Occurrences:
    """Return each anchor occurrence with a context hash of all words covered by its nodes' edges."""
    walks = _WalkBlock(block["text"], k, hash_key)
    run_starts = np.flatnonzero(arrays.run_start_mask(walks.anchor_of_node))
    pos = walks.anchor_of_node[run_starts]
    doc_idx = arrays.owners(np.searchsorted(run_starts, walks.node_bounds))
    start = np.maximum(pos - walks.choices, walks.bounds[doc_idx])
    end = np.minimum(pos + k, walks.bounds[doc_idx + 1])
    context_hashes = walks.rolling.between(start, end).view(np.int64) + (pos - start)
    return Occurrences(
        doc_idx, pos - walks.bounds[doc_idx], walks.anchor_hashes[pos], context_hashes
    )


def _extract_node_occurrences(
    k: int, hash_key: int, block: pa.RecordBatch
) -> Occurrences:
    """Return the nodes anchored at `places`, each with a context hash of its incoming and outgoing edges."""
    walks = _WalkBlock(block["text"], k, hash_key)
    is_candidate = _position_mask(block["places"], walks.bounds)[walks.anchor_of_node]
    pos = walks.nodes[is_candidate]
    doc_idx = arrays.owners(walks.node_bounds)[is_candidate]
    edges = walks.rolling.windows(k)
    edge_in = np.where(
        pos == walks.bounds[doc_idx], _NO_EDGE, edges.take(pos - 1, mode="clip")
    )
    edge_out = np.where(
        pos + k - 1 == walks.bounds[doc_idx + 1], _NO_EDGE, edges.take(pos, mode="clip")
    )
    node_hashes = walks.rolling.between(pos, pos + k - 1)
    return Occurrences(
        doc_idx,
        pos - walks.bounds[doc_idx],
        node_hashes,
        arrays.mix(edge_in) + edge_out,
    )


def _position_mask(places: pa.ListArray, bounds: np.ndarray) -> np.ndarray:
    """Convert per-document word positions to a boolean mask over all words in the block."""
    mask = np.zeros(bounds[-1], bool)
    mask[
        places.flatten().to_numpy() + bounds[arrays.owners(arrays.list_offsets(places))]
    ] = True
    return mask


def _compact_blocks(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in arrays.blocks(arrays.to_text_buffer(batch["text"]).bounds):
            keys = batch["key"][rows]
            doc_paths = _extract_paths(k, batch["text"][rows], batch["places"][rows])
            steps = doc_paths.flatten()
            bounds = arrays.list_offsets(doc_paths)
            doc_ids = keys.field("id").to_numpy()[arrays.owners(bounds)]
            start = steps.field("start").to_numpy()
            digests = steps.field("digest").dictionary_encode()
            path_idx = digests.indices.to_numpy()
            order = np.lexsort([start, doc_ids, path_idx])
            first_idx = order[arrays.run_start_mask(path_idx[order])]
            paths = arrays.to_struct_array(
                digest=digests.dictionary,
                source_id=doc_ids[first_idx],
                source_start=start[first_idx],
            )
            indexed_steps = arrays.to_struct_array(
                start=start, end=steps.field("end"), path=path_idx
            )
            walks = arrays.to_struct_array(
                key=keys, steps=arrays.to_list_array(bounds, indexed_steps)
            )
            block_row = [
                arrays.to_list_array(np.array([0, len(items)]), items)
                for items in (paths, walks)
            ]
            yield pa.record_batch(block_row, ["paths", "walks"])


def _extract_paths(k: int, column: pa.Array, junctions: pa.ListArray) -> pa.Array:
    """Split each walk at its junctions into paths, each with a digest of the exact bytes of its words."""
    texts = arrays.to_text_buffer(column)
    words = arrays.split_words(texts)
    has_edge = np.diff(words.bounds) >= k
    is_endpoint = _position_mask(junctions, words.bounds)
    is_endpoint[words.bounds[:-1][has_edge]] = is_endpoint[
        words.bounds[1:][has_edge] - k + 1
    ] = True
    endpoints = np.flatnonzero(is_endpoint)
    doc_idx = arrays.owners(np.searchsorted(endpoints, words.bounds))
    start_idx = np.flatnonzero(doc_idx[:-1] == doc_idx[1:])
    start = endpoints[start_idx]
    end = endpoints[start_idx + 1] + k - 1
    doc_start = words.bounds[doc_idx[start_idx]]
    word_buffer = arrays.extract_space_terminated_words(
        texts.data, words.start, words.end
    )
    digest = arrays.digest_ranges(
        word_buffer.data, word_buffer.bounds[start], word_buffer.bounds[end]
    )
    paths = arrays.to_struct_array(
        start=start - doc_start, end=end - doc_start, digest=digest
    )
    return arrays.to_list_array(np.searchsorted(start, words.bounds), paths)


def _remove_passages(column: pa.Array, passages: pa.ListArray) -> pa.Array:
    texts = arrays.to_text_buffer(column)
    words = arrays.split_words(texts)
    merged_spans, is_removed = arrays.merge_span_lists(passages, words.bounds)
    n_words = np.diff(words.bounds)
    n_removed = arrays.sum_span_lengths(merged_spans)
    # In this view of the buffer, even elements are words and odd elements are the separators between them.
    parts = arrays.TextBuffer(
        texts.data,
        np.append(np.column_stack([words.start, words.end]), len(texts.data)),
    ).to_arrow()
    remaining_words = arrays.to_list_array(
        arrays.lengths_to_offsets(n_words - n_removed),
        parts.take(2 * np.flatnonzero(~is_removed)),
    )
    return arrays.to_struct_array(
        n_words=n_words,
        n_removed=n_removed,
        text=pc.binary_join(remaining_words, b" ").view(pa.string()),
        passages=arrays.to_list_array(
            arrays.list_offsets(passages), passages.flatten()
        ),
    )
