"""Near-duplicate detection using MinHash LSH, with odd sketches to filter candidate pairs.

Texts that are identical after lowercasing collapse into one node, and nodes with the same band key share a
bucket. A bucket is resolved once every pair of members is either connected or has been compared. Buckets are
never expanded into all pairs:

1. Compare each member with the bucket's centre. This connects a duplicate cluster of any size.
2. If a bucket has few outliers (members outside its largest component), compare them with the other members
   in size-bounded batches called cells.
3. Buckets with many outliers are caused by boilerplate. Re-bucket their members by their rarest shingles
   (prefix filtering, which loses no edges) and resolve the new buckets in the same way.

Each comparison checks the odd sketches first, and the full shingle sets only if the sketches are close.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceflow.functions.columns import named_struct
from priceflow.llm import arrays, minhash
from priceflow.llm.cells import find_links_in_cells
from priceflow.llm.components import connected_components
from priceflow.llm.corpus import (
    join_results,
    doc_id,
    join_lookup,
    row_key,
    save_step,
    text_or_empty,
)
from priceflow.llm.minhash import SimilarityConfig
from priceflow.operators.skew import skew_join_aggregate

# A task holds one cell's shingle sets in memory. The minimum cost per text limits a cell to about 500 hosts.
_SHINGLES_PER_CELL = 200_000
_MIN_SHINGLES_PER_HOST = 400
_VISITORS_PER_CELL = 500
_MEMBERS_PER_LANE = 1_000_000


def mark_near_copies(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    max_strays: int = 1024,
    output: str = "near",
) -> DataFrame:
    """Group near-duplicate documents into connected components and mark the smallest id in each as kept.

    The output struct contains `n_shingles`, `component_id` (the component's smallest id) and `kept`.
    `max_strays` is the outlier limit per bucket; it only selects between steps 2 and 3 in the module docstring.

    Texts with no words never match. Null ids rank last, so `component_id` is null only if all ids in the
    component are null. Every row whose id equals `component_id` is marked `kept`, including duplicate rows.
    Long texts are compared in full, so memory scales with the shingle count of the two longest texts compared.
    """
    similarity = replace(
        similarity, hash_key=similarity.hash_key or arrays.generate_hash_key()
    )
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    signature_structs = texts.select(
        "key", minhash.signature(F.col("text"), similarity).alias("signature")
    )
    signatures = save_step(signature_structs.select("key", "signature.*"), "signatures")
    nodes = save_step(_build_distinct_text_nodes(signatures), "distinct-texts")

    bands = nodes.select(
        F.explode("bands").alias("bucket"),
        "node",
        "n_shingles",
        F.lit(True).alias("leading"),
    )
    lsh_buckets = _filter_candidate_buckets(bands)
    candidate_nodes = nodes.join(lsh_buckets, "node", "left_semi").select(
        "key", "node", "n_shingles", "sketch"
    )
    candidates = save_step(
        texts.join(candidate_nodes, "key").drop("key").dropDuplicates(["node"]),
        "candidates",
    )
    verifier = _PairVerifier(candidates, similarity)

    unresolved, roots = _resolve_buckets_with_few_outliers(
        lsh_buckets,
        verifier.connect(_pair_with_bucket_centre(lsh_buckets)),
        verifier,
        max_strays,
    )
    if unresolved is not None:
        unresolved = _filter_candidate_buckets(
            _build_prefix_buckets(
                candidates.join(unresolved, "node", "left_semi"), similarity
            )
        )
        roots = verifier.connect(_pair_with_bucket_centre(unresolved), roots)
    while unresolved is not None:
        unresolved, roots = _resolve_buckets_with_few_outliers(
            unresolved, roots, verifier, max_strays, thin_out=True
        )
        max_strays *= 8

    labelled = _with_roots(nodes.select("node", "digest", "first_id"), roots)
    components = join_lookup(
        labelled,
        labelled.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "root",
    )
    row_digests = signatures.select("key", "digest", "n_shingles").distinct()
    results = row_digests.join(
        components.select("digest", "component_id"), "digest", "left"
    ).drop("digest")
    return join_results(docs, row_key(), results, output, _build_dedup_result)


def _build_dedup_result(found: Column) -> Column:
    component_id = F.coalesce(found["component_id"], doc_id())
    return named_struct(
        n_shingles=found["n_shingles"],
        component_id=component_id,
        kept=doc_id().eqNullSafe(component_id),
    )


@dataclass(frozen=True)
class _PairVerifier:
    """Verifies candidate pairs. `candidates` has the shingle count, sketch and text of every node sharing a bucket."""

    candidates: DataFrame
    similarity: SimilarityConfig

    def connect(self, pairs: DataFrame, roots: DataFrame | None = None) -> DataFrame:
        """Verify the (`node`, `other`) pairs and merge the matches into the connected components in `roots`."""
        min_size, max_size = (
            func("n_shingles", "other_n_shingles") for func in (F.least, F.greatest)
        )
        distance = minhash.sketch_distance(F.col("sketch"), F.col("other_sketch"))
        with_sketches = (
            pairs.distinct()
            .join(self._others("n_shingles", "sketch"), "other")
            .join(self.candidates, "node")
        )
        prefiltered = with_sketches.filter(
            (100 * min_size >= self.similarity.min_percent * max_size)
            & (distance <= self.similarity.max_sketch_distance)
        )
        # Pairs end up sorted by `other`, so a centre's text is shingled once and reused across many pairs.
        with_texts = prefiltered.select("node", "other", "text").join(
            self._others("text"), "other"
        )
        is_match = minhash.is_near_duplicate(
            F.col("text"), F.col("other_text"), self.similarity
        )
        edges = with_texts.filter(is_match).select("node", "other")
        return connected_components(edges if roots is None else edges.union(roots))

    def connect_visitors(self, cell_members: DataFrame, roots: DataFrame) -> DataFrame:
        """Match each cell's visitors (probe side) against its hosts (build side) and merge the edges into `roots`."""
        return connected_components(
            find_links_in_cells(cell_members, self.candidates, self.similarity).union(
                roots
            )
        )

    def _others(self, *columns: str) -> DataFrame:
        return self.candidates.select("node", *columns).toDF(
            "other", *(f"other_{name}" for name in columns)
        )


def _build_distinct_text_nodes(signatures: DataFrame) -> DataFrame:
    """Return one numbered node per distinct lowercased text, with its smallest id and an arbitrary row's key."""
    first_values = [
        F.first(name).alias(name) for name in ("key", "n_shingles", "bands", "sketch")
    ]
    distinct_texts = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("key.id").alias("first_id"), *first_values)
    )
    return distinct_texts.withColumn("node", F.monotonically_increasing_id())


def _with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    return join_lookup(members, roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _filter_candidate_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets with two or more nodes, at least one of which is `leading`.

    `company` is a centrality score: the total size of a node's buckets. Within a duplicate cluster, the
    original document scores highest.
    """
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.max("leading").alias("led")
    )
    candidates = skew_join_aggregate(
        members, bucket_stats.filter("size > 1 and led"), ["bucket"]
    )
    centrality = F.sum("size").over(Window.partitionBy("node"))
    return save_step(
        candidates.select(
            "bucket", "node", "n_shingles", "leading", centrality.alias("company")
        ),
        "buckets",
    )


def _pair_with_bucket_centre(members: DataFrame) -> DataFrame:
    """Pair each member with the most central member of its bucket."""
    centres = members.groupBy("bucket").agg(
        F.max(F.struct("leading", "company", "node"))["node"].alias("other")
    )
    return (
        join_lookup(members, centres, "bucket")
        .filter("node != other")
        .select("node", "other")
    )


def _resolve_buckets_with_few_outliers(
    members: DataFrame,
    roots: DataFrame,
    verifier: _PairVerifier,
    max_strays: int,
    thin_out: bool = False,
) -> tuple[DataFrame | None, DataFrame]:
    """Resolve buckets with at most `max_strays` outliers; return the remaining buckets (or None) and the components.

    With `thin_out`, also sample about `max_strays` outliers from each remaining bucket, compare them and
    remove them from that bucket.
    """
    labelled = _with_roots(
        members.select("bucket", "node", "n_shingles", "leading"), roots
    )
    bucket_stats = (
        labelled.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("main_root"),
            (F.sum("count") - F.max("count")).alias("strays"),
            F.sum("count").alias("size"),
        )
    )
    over_limit = F.col("strays") > max_strays
    is_selected = (
        F.pmod(F.xxhash64("node"), F.lit(2**32)) / 2**32 * F.col("strays") < max_strays
        if thin_out
        else ~over_limit
    )
    unresolved = join_lookup(labelled, bucket_stats.filter("strays > 0"), "bucket")
    unresolved = save_step(
        unresolved.withColumn(
            "due", is_selected & (F.col("root") != F.col("main_root"))
        ),
        "open-buckets",
    )
    has_probes, any_over_limit, n_members = unresolved.agg(
        F.max("due"), F.max(over_limit), F.count("*")
    ).first()
    if has_probes:
        roots = verifier.connect_visitors(
            _build_cell_members(unresolved, lanes=n_members // _MEMBERS_PER_LANE + 1),
            roots,
        )
    return (
        unresolved.filter(over_limit & ~F.col("due")) if any_over_limit else None
    ), roots


def _assign_cells(members: DataFrame) -> DataFrame:
    """Assign each node a `cell` by grouping nodes on their largest bucket and splitting groups to bound cell size."""
    nodes = members.groupBy("node", "root", "n_shingles").agg(
        F.max(F.struct("size", "bucket"))["bucket"].alias("home")
    )
    total_cost = F.sum(F.greatest("n_shingles", F.lit(_MIN_SHINGLES_PER_HOST)))
    cell_counts = nodes.groupBy("home").agg(
        F.ceil(total_cost / _SHINGLES_PER_CELL).alias("cells")
    )
    cell = F.xxhash64("home", F.pmod(F.xxhash64("node"), F.col("cells")))
    return save_step(
        skew_join_aggregate(nodes, cell_counts, ["home"]).select(
            cell.alias("cell"), "node", "root"
        ),
        "homes",
    )


def _build_cell_members(members: DataFrame, lanes: int) -> DataFrame:
    """Put each node on the build side of its cell, and each `due` member on the probe side of its bucket's cells.

    Cell lists are split into `lanes` shards so that collected arrays do not grow with bucket size.
    """
    assignments = _assign_cells(members)
    with_cells = join_lookup(members, assignments.select("node", "cell"), "node")
    bucket_cells = with_cells.groupBy(
        "bucket", F.pmod("cell", F.lit(lanes)).alias("lane")
    ).agg(
        F.collect_set("cell").alias("all"),
        F.collect_set(F.when(F.col("leading"), F.col("cell"))).alias("led"),
    )
    target_cells = F.when(F.col("leading"), F.col("all")).otherwise(F.col("led"))
    distinct_cells = F.array_distinct(F.flatten(F.collect_list(target_cells)))
    grouped_probes = skew_join_aggregate(
        members.filter("due"), bucket_cells, ["bucket"]
    ).groupBy("node", "root", "lane")
    probes = grouped_probes.agg(distinct_cells.alias("cells")).select(
        F.explode("cells").alias("cell"), "node", "root"
    )
    return _salt_skewed_cells(assignments, save_step(probes, "visits"))


def _salt_skewed_cells(assignments: DataFrame, probes: DataFrame) -> DataFrame:
    """Salt each cell by probe count, replicating its build side and distributing probes across the replicas."""
    salt_counts = probes.groupBy("cell").agg(
        F.ceil(F.count("*") / _VISITORS_PER_CELL).alias("copies")
    )
    build_side = skew_join_aggregate(assignments, salt_counts, ["cell"]).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    probe_side = skew_join_aggregate(probes, salt_counts, ["cell"]).withColumn(
        "copy", F.pmod(F.xxhash64("node"), "copies") + 1
    )
    cell_members = build_side.withColumn("is_host", F.lit(True)).union(
        probe_side.withColumn("is_host", F.lit(False))
    )
    return cell_members.select(
        F.xxhash64("cell", "copy").alias("cell"), "node", "root", "is_host"
    )


def _build_prefix_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Bucket nodes by their rarest shingles, using the shortest prefix that guarantees near-duplicates share one.

    For a pair meeting threshold `t`, the overlap is at least `2t / (1 + t)` of the smaller set and `t` of the larger.
    Their rarest common shingle is therefore marked `leading` in the smaller set and is in the prefix of the larger.
    """
    hashes = minhash.shingle_hashes(F.col("text"), similarity)
    shingles = nodes.select("node", "n_shingles", F.explode(hashes).alias("bucket"))
    shared_shingles = shingles.join(
        shingles.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    frequency_rank = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("count"), "bucket"))
        .cast("long")
    )
    rank = F.col("rank")
    size = F.col("n_shingles")
    percent = similarity.min_percent
    prefix = shared_shingles.withColumn("rank", frequency_rank).filter(
        100 * rank >= percent * size
    )
    return prefix.select(
        "bucket",
        "node",
        size,
        ((100 + percent) * rank >= 2 * percent * size).alias("leading"),
    )
