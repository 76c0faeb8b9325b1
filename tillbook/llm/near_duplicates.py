"""Cluster near-duplicate documents using MinHash LSH, with Bayesian pruning and exact verification.

1. Documents with identical words are deduplicated into one *node*, regardless of the number of copies.
2. Nodes whose signatures match in a band share an LSH *bucket* and become candidate pairs.
3. In a large bucket, each node is first compared with a single pivot. This resolves a large cluster of near
   duplicates in linear time, and is repeated with new pivots while it eliminates enough pairs.
4. All pairs that share a bucket and are not yet connected are then compared in tiles of bounded size.

Step 4 covers every remaining candidate, so step 3 only affects performance. Buckets are never truncated.
"""

from itertools import chain, count
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import derive_columns, named
from tillbook.llm.frames import (
    DOCUMENT_KEY,
    with_arrow_columns,
    materialize_lookup,
    apply_preserving_columns,
    broadcast_if_small,
)
from tillbook.llm.minhash import SimilarityConfig
from tillbook.llm.tiles import (
    BOTH,
    LEFT,
    RIGHT,
    verify_candidate_pairs,
    filter_by_signature,
)
from tillbook.llm.words import encode_utf8
from tillbook.operators.graphs import connected_components
from tillbook.operators.relational import union_all
from tillbook.workspace import materialize_table

# Approximate number of texts on each side of a tile. Long texts count once per WORDS_PER_TEXT words.
TEXTS_PER_BLOCK = 500
WORDS_PER_TEXT = 1000

# Node count above which a bucket is large (`crowded`). Pivots are used while more than this many nodes are
# outside its largest component.
CROWD = 100


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the minimum id in its cluster) and `kept` flag.

    Clustering is transitive. A text shorter than the shingle size counts as one shingle; a null or blank text has
    no shingles and matches nothing. Null ids sort last.
    """
    return _assign_representatives(docs, similarity, block_texts).selectExpr(
        "document.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "document = leader AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep a single copy of the row with the minimum id in each cluster. Rows with no words are always kept."""
    copy_counts = (
        _assign_representatives(docs, similarity, TEXTS_PER_BLOCK)
        .filter("n_shingles > 0")
        .groupBy("document", "leader")
        .count()
    )
    duplicates = materialize_lookup(
        copy_counts.filter("document != leader OR count > 1").selectExpr(
            "document", "document = leader AS keep_one"
        )
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        df = derive_columns(df, document=DOCUMENT_KEY)
        unique_df = df.join(duplicates, "document", "anti")
        repeated_representatives = duplicates.filter("keep_one")
        if repeated_representatives.isEmpty():
            return unique_df
        return unique_df.unionByName(
            df.join(repeated_representatives, "document", "semi").dropDuplicates(
                ["document"]
            )
        )

    return apply_preserving_columns(docs, deduplicate)


def _assign_representatives(
    docs: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return each row's `document`, `n_shingles` and `leader` (the minimum document key in its cluster)."""
    texts = docs.select("text", *named(document=DOCUMENT_KEY))
    schema = "n_words bigint, n_shingles bigint, digest binary, signature binary"
    sketched = with_arrow_columns(
        texts, lambda batch: similarity.sketch(encode_utf8(batch)), ["text"], schema
    )
    sketches = materialize_table(sketched.drop("text"))
    nodes = materialize_table(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "signature", "n_words")
        .agg(*named(document="min(document)", copies="count(*)"))
        .selectExpr("*", "monotonically_increasing_id() AS node")
    )
    components = _cluster_candidates(nodes, texts, similarity, block_texts)
    representatives = (
        nodes.join(broadcast_if_small(components), "node")
        .groupBy("component")
        .agg(*named(leader="min(document)"))
    )
    assigned = nodes.join(
        materialize_lookup(
            components.join(materialize_lookup(representatives), "component")
        ),
        "node",
        "left",
    )
    duplicates = assigned.filter("copies > 1 OR leader != document").selectExpr(
        "digest", "nvl(leader, document) AS leader"
    )
    return sketches.join(materialize_lookup(duplicates), "digest", "left").selectExpr(
        "document", "n_shingles", "nvl(leader, document) AS leader"
    )


def _cluster_candidates(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return the connected `component` of each `node` that shares a bucket with another node."""
    members = materialize_table(_find_shared_buckets(nodes, similarity))
    candidate_nodes = nodes.join(
        materialize_lookup(
            members.groupBy("node").agg(*named(crowds="count_if(crowded)"))
        ),
        "node",
    )
    node_lookup = materialize_lookup(
        candidate_nodes.select("document", "node", "crowds", "signature"),
        extra_bytes=similarity.hashes,
    )
    candidates = materialize_table(
        texts.join(node_lookup, "document")
        .dropDuplicates(["document"])
        .drop("document")
    )

    components = candidates.selectExpr("node", "node AS component", "crowds")
    pending_pairs = inf
    # The node that appears in the most large buckets is the most central in its cluster, so it is the best first pivot.
    for pivot_priority in chain(
        ["crowds"], (f"xxhash64(node, {seed})" for seed in count())
    ):
        large_bucket_members = materialize_table(
            members.filter("crowded").join(broadcast_if_small(components), "node")
        )
        buckets = materialize_lookup(
            _find_unresolved_buckets(large_bucket_members, pivot_priority)
        )
        pivot_buckets = buckets.filter(f"size - main.size > {CROWD}")
        previous_pairs = pending_pairs
        pending_pairs = pivot_buckets.selectExpr(
            "sum(double(size) * (size - main.size))"
        ).first()[0]
        if not pending_pairs or pending_pairs > previous_pairs / 2:
            break
        tile_assignments = _assign_pivot_tiles(
            large_bucket_members.join(pivot_buckets, "bucket"), block_texts
        )
        components = _merge_components(
            components,
            verify_candidate_pairs(
                tile_assignments, candidates.filter("crowds > 0"), similarity
            ),
        )

    remaining = _deduplicate_buckets(members.filter("NOT crowded")).join(
        broadcast_if_small(components), "node"
    )
    if not buckets.isEmpty():
        remaining = union_all(
            [
                remaining,
                _merge_large_buckets(large_bucket_members.join(buckets, "bucket")),
            ]
        )
    tile_assignments = _assign_all_pairs_tiles(remaining, block_texts)
    return _merge_components(
        components,
        verify_candidate_pairs(
            filter_by_signature(tile_assignments, candidates, similarity),
            candidates,
            similarity,
        ),
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    remapped = components.join(
        materialize_lookup(connected_components(edges).toDF("component", "merged")),
        "component",
        "left",
    )
    return materialize_table(
        remapped.selectExpr("node", "nvl(merged, component) AS component")
    )


def _find_shared_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    width = similarity.band_width
    banded = nodes.selectExpr(
        "*", f"explode(sequence(0, {similarity.bands - 1})) AS band"
    ).select(
        "node",
        "band",
        *named(
            bucket=f"xxhash64(band, substring(signature, {width} * band + 1, {width}))",
            weight=f"n_words div {WORDS_PER_TEXT} + 1",
        ),
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .count()
        .filter("count > 1")
        .selectExpr("bucket", f"count > {CROWD} AS crowded")
    )
    return banded.join(materialize_lookup(shared_buckets), "bucket")


def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Deduplicate small buckets by member set, keeping the lowest band. Near duplicates collide in most bands."""
    buckets = members.groupBy("bucket", "band").agg(
        *named(nodes="sort_array(collect_list(node))", load="sum(weight)")
    )
    distinct = buckets.groupBy("nodes", "load").agg(
        *named(band="min(band)", bucket="min(bucket)")
    )
    return distinct.selectExpr(
        "bucket",
        "band",
        "load",
        "0 AS main_load",
        "NULL AS main",
        "explode(nodes) AS node",
    )


def _merge_large_buckets(members: DataFrame) -> DataFrame:
    """Merge large buckets that share a `main` component, unless merging would increase the number of pairs.

    Buckets from one near-duplicate cluster overlap heavily, and each would otherwise need its own copy of the texts.
    """
    members = derive_columns(members, main_load="main.load").withColumn(
        "main", F.col("main.component")
    )
    unions = materialize_table(
        members.groupBy("main", "node", "component", "weight").agg(
            *named(partners="sum(load - main_load)")
        )
    )
    load_aggs = named(
        load="sum(weight)",
        main_load="sum(if(component = main, weight, 0))",
        pairs="sum(double(partners) * weight)",
    )
    mergeable = materialize_lookup(
        unions.groupBy("main")
        .agg(*load_aggs)
        .filter("double(load) * (load - main_load) <= pairs")
    )
    merged = derive_columns(
        unions.join(mergeable, "main"), bucket="xxhash64(main)", band="0"
    )
    return union_all([merged, members.join(mergeable, "main", "anti")])


def _find_unresolved_buckets(members: DataFrame, lot: str) -> DataFrame:
    """Return buckets that span multiple components, with their `size`, `load` and largest (`main`) component.

    `lot` is a SQL expression for pivot priority: the main component's `pivot` is the node that maximizes it.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        *named(
            size="count(*)",
            load="sum(weight)",
            lot=f"max({lot})",
            pivot=f"max_by(node, {lot})",
        )
    )
    largest_sql = "max(struct(size, lot, component, load, pivot))"
    return (
        component_stats.groupBy("bucket")
        .agg(*named(size="sum(size)", load="sum(load)", main=largest_sql))
        .filter("size > main.size")
    )


def _assign_pivot_tiles(members: DataFrame, block_texts: int) -> DataFrame:
    """Pair each node outside the main component with one pivot, from the largest component it shares a bucket with."""
    block_sql = f"pmod(xxhash64(node), ceil((load - main.load) / {block_texts}))"
    best_pivot_sql = f"max(struct(main, xxhash64(bucket, {block_sql}) AS tile))"
    assignments = (
        members.filter("component != main.component")
        .groupBy("node", "component")
        .agg(*named(choice=best_pivot_sql))
    )
    sides_sql = f"stack(2, {RIGHT}, node, component, {LEFT}, choice.main.pivot, choice.main.component)"
    return assignments.selectExpr(
        "choice.tile", "0 AS band", f"{sides_sql} AS (side, node, component)"
    ).distinct()


def _assign_all_pairs_tiles(members: DataFrame, block_texts: int) -> DataFrame:
    """Split each bucket into blocks and create a tile per block pair, skipping pairs within the `main` component."""
    with_block_counts = derive_columns(
        derive_columns(members, main_load=f"if(load > {block_texts}, main_load, 0)"),
        main_blocks=f"ceil(main_load / {block_texts})",
        outer_blocks=f"ceil((load - main_load) / {block_texts})",
        in_main="main_load > 0 AND component = main",
    )
    block_sql = "if(in_main, outer_blocks + pmod(xxhash64(node), main_blocks), pmod(xxhash64(node), outer_blocks))"
    other_blocks_sql = (
        "explode(sequence(0, outer_blocks + if(in_main, 0, main_blocks) - 1))"
    )
    return with_block_counts.selectExpr(
        "*", f"{block_sql} AS block", f"{other_blocks_sql} AS other"
    ).select(
        "band",
        "node",
        "component",
        *named(
            tile="xxhash64(bucket, least(block, other), greatest(block, other))",
            side=f"CASE WHEN block < other THEN {LEFT} WHEN block > other THEN {RIGHT} ELSE {BOTH} END",
        ),
    )
