"""Compare texts cell by cell within a task, without materializing candidate pairs as rows.

A cell holds a bounded set of hosts (the build side). Probe rows are streamed in blocks, and each block is compared
with all hosts at once by the Hamming distance between their odd sketches. Texts are fetched only for members with
a candidate match, and full shingle sets are compared only if the two members are still in different components.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.llm.minhash import SKETCH_BITS, SimilarityConfig

_CELL_MEMBER_SCHEMA = "cell long, node long, root long, is_host boolean"
_ROWS_PER_BATCH = 10_000
_PROBES_PER_BLOCK = 32


class _CellMember(NamedTuple):
    cell: int
    node: int
    root: int
    is_host: bool
    n_shingles: int
    sketch: np.ndarray
    text: bytes | None


_CandidateMatches = Iterator[tuple[_CellMember, np.ndarray]]
_CellHandler = Callable[[list[_CellMember], _CandidateMatches], Iterator[tuple]]


def find_links_in_cells(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `(node, other)` edges that put each probe in the same component as all similar hosts in its cells.

    `members` has `cell`, `node`, the current `root` of the node's component, and `is_host`. `candidates` has each
    node's `n_shingles`, `sketch` and `text`.
    """

    def apply_per_cell(
        df: DataFrame, node_features: DataFrame, work: _CellHandler, schema: str
    ) -> DataFrame:
        partitioned = (
            df.join(node_features, "node")
            .repartition("cell")
            .sortWithinPartitions("cell", F.desc("is_host"))
        )
        names = [field.split()[0] for field in schema.split(",")]
        return partitioned.mapInArrow(
            partial(_process_cells, similarity, work, names), schema
        )

    with_texts = candidates.withColumn("text", F.col("text").cast("binary"))
    matched = apply_per_cell(
        members,
        with_texts.withColumn("text", F.lit(None).cast("binary")),
        _select_candidate_members,
        _CELL_MEMBER_SCHEMA,
    )
    return apply_per_cell(
        matched, with_texts, partial(_verify_links, similarity), "node long, other long"
    )


def _process_cells(
    similarity: SimilarityConfig,
    work: _CellHandler,
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    hosts: list[_CellMember] = []
    output_rows: list[tuple] = []
    for (cell, is_host), members in groupby(
        _read_cell_members(batches), attrgetter("cell", "is_host")
    ):
        if is_host:
            hosts = list(members)
        elif hosts and hosts[0].cell == cell:
            for row in work(hosts, _find_candidate_matches(hosts, members, similarity)):
                output_rows.append(row)
                if len(output_rows) == _ROWS_PER_BATCH:
                    yield pa.record_batch(list(zip(*output_rows)), names)
                    output_rows = []
    if output_rows:
        yield pa.record_batch(list(zip(*output_rows)), names)


def _read_cell_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_CellMember]:
    for batch in batches:
        sketches = (
            batch["sketch"]
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(-1, SKETCH_BITS // 64)
        )
        yield from map(
            _CellMember,
            *(
                sketches if name == "sketch" else batch[name].to_pylist()
                for name in _CellMember._fields
            ),
        )


def _find_candidate_matches(
    hosts: list[_CellMember],
    probes: Iterator[_CellMember],
    similarity: SimilarityConfig,
) -> _CandidateMatches:
    """Yield each probe that has candidate hosts in other components, with their indices sorted by sketch distance."""
    (roots, sizes, sketches), max_distance = (
        _members_to_arrays(hosts),
        similarity.max_sketch_distance,
    )
    for block in batched(probes, _PROBES_PER_BLOCK):
        probe_roots, probe_sizes, probe_sketches = (
            values[:, None] for values in _members_to_arrays(block)
        )
        distance = np.bitwise_count(sketches ^ probe_sketches).sum(
            axis=2, dtype=np.int16
        )
        size_ratio_ok = 100 * np.minimum(
            sizes, probe_sizes
        ) >= similarity.min_percent * np.maximum(sizes, probe_sizes)
        is_candidate = (
            (distance <= max_distance) & (roots != probe_roots) & size_ratio_ok
        )
        for probe_idx in np.flatnonzero(is_candidate.any(axis=1)):
            host_indices = np.flatnonzero(is_candidate[probe_idx])
            yield block[probe_idx], host_indices[
                np.argsort(distance[probe_idx, host_indices], kind="stable")
            ]


def _members_to_arrays(members: Sequence[_CellMember]) -> list[np.ndarray]:
    columns = _CellMember(*zip(*members))
    return [
        np.array(values)
        for values in (columns.root, columns.n_shingles, columns.sketch)
    ]


def _select_candidate_members(
    hosts: list[_CellMember], meetings: _CandidateMatches
) -> Iterator[tuple]:
    has_match = np.zeros(len(hosts), bool)
    for probe, host_indices in meetings:
        has_match[host_indices] = True
        yield probe[:4]
    yield from (hosts[host_idx][:4] for host_idx in np.flatnonzero(has_match))


def _verify_links(
    similarity: SimilarityConfig, hosts: list[_CellMember], meetings: _CandidateMatches
) -> Iterator[tuple]:
    get_host_shingles = cache(
        lambda host_idx: similarity.shingles(hosts[host_idx].text)
    )
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    for probe, host_indices in meetings:
        probe_shingles = similarity.shingles(probe.text)
        for host_idx in host_indices.tolist():
            probe_root = find_root(probe.root)
            host_root = find_root(hosts[host_idx].root)
            if probe_root != host_root and similarity.holds(
                probe_shingles, get_host_shingles(host_idx)
            ):
                parents[probe_root] = host_root
                yield probe.root, hosts[host_idx].root
