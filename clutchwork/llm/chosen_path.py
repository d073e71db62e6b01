"""All-pairs similarity join on word shingle sets using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each text is embedded as a MinHash signature of 128 tokens. A run starts with all texts in one bucket and recursively
splits buckets on sampled tokens, so texts stay together as long as they share every token on the path. A bucket is
compared by brute force once it is small, or so uniform that splitting would not shrink it. The number of runs is
derived from the target recall, and all runs execute in parallel.

A large, uniform bucket is a family of near-duplicates. Its core is linked using only distances to a pivot (see
`families`), and only the texts outside the core are compared, against the core and against each other.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    avg,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    first,
    floor,
    getbit,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    signum,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from clutchwork.llm.batches import map_texts, to_struct_array
from clutchwork.llm.brute_force import TILE_RESULT_SCHEMA, compare_tile
from clutchwork.llm.components import find_connected_components
from clutchwork.llm.corpus import (
    document_key,
    read_corpus,
    sanitize_text,
    wrap_rows_with_key,
)
from clutchwork.llm.families import find_family_cores
from clutchwork.llm.ragged import to_list_array, minhash_signatures
from clutchwork.llm.words import hash_shingles, hash_words
from clutchwork.operators.joins import lookup_join
from clutchwork.session import materialize, scratch_tables

_TOKENS = 128
# Bucket sizes are checked after every three splits. Buckets still large after the last round are compared in tiles.
_SPLITS_PER_ROUND, _ROUNDS = 3, 3
# The mean similarity within a bucket is estimated from the parities of a few tokens.
_PROBED_TOKENS, _UNIFORM_SIMILARITY = 8, 0.5


@dataclass(frozen=True)
class SimilarityJoinSettings:
    """Similarity criteria and partitioning settings for the similarity join.

    `target_recall` is the probability of finding a pair that is exactly at the threshold and whose buckets never get
    small; recall is higher for other pairs. The size settings bound the memory used per task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.999
    small_bucket: int = 64
    block_texts: int = 1024
    block_shingles: int = 750_000

    def __post_init__(self):
        if not (0.1 <= self.threshold <= 1 and 0 < self.target_recall <= 0.99999):
            raise ValueError(
                "the threshold must be between 0.1 and 1, and the target recall at most 0.99999"
            )

    @property
    def runs(self) -> int:
        """The minimum number of runs needed to reach the target recall.

        A split samples 1 / threshold tokens on average, so the paths that a pair shares form a branching process.
        Its extinction probability is averaged over the number of tokens shared by a pair at the threshold.
        """
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        shared_tokens = np.arange(_TOKENS + 1)
        weights = np.array([math.comb(_TOKENS, k) for k in shared_tokens], float)
        weights *= self.threshold**shared_tokens * (1 - self.threshold) ** (
            _TOKENS - shared_tokens
        )
        survival_prob = np.ones(_TOKENS + 1)
        for _ in range(_SPLITS_PER_ROUND * _ROUNDS):
            branch_survival = survival_prob * shared_tokens / _TOKENS
            survival_prob = 1 - (1 - branch_survival) ** min_branches * (
                1 - extra_branch_prob * branch_survival
            )
        return next(
            runs
            for runs in count(1)
            if weights @ (1 - survival_prob) ** runs <= 1 - self.target_recall
        )


def cluster_similar_documents(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Return each row's `doc_id`, the `class_id` of its cluster of similar documents, and its `n_links`.

    Two rows are linked if their texts are equal, or if the exact Jaccard similarity of their shingle sets reaches
    the threshold. Clusters are the connected components of these links. A text shorter than a shingle counts as one
    shingle. Null and empty texts are equal to each other, and repeated rows are treated like any other duplicates.
    `class_id` is the smallest id in the cluster, and is null only if all of its ids are null.
    """
    return _assign_clusters(docs, settings).select("doc_id", "class_id", "n_links")


def keep_one_per_class(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Deduplicate `docs`, keeping the full row with the smallest id in each cluster. Ties keep one row."""
    leader_keys = (
        _assign_clusters(docs, settings).filter("leads").select("key").distinct()
    )
    return (
        wrap_rows_with_key(docs, document_key())
        .dropDuplicates(["key"])
        .join(leader_keys, "key")
        .select("row.*")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    return cluster_similar_documents(read_corpus(spark, data_dir))


def _assign_clusters(docs: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    rank = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", document_key().alias("key")
    )
    rows = docs.select(rank.alias("rank"), sanitize_text().alias("text")).withColumn(
        "digest", unhex(md5("text"))
    )
    with scratch_tables(docs.sparkSession) as store:
        # Collapse exact duplicates into one node, so that a huge group of them costs no more than one text.
        embedded = store(_embed_documents(rows, settings.shingle_words))
        embedding_aggs = (first(name).alias(name) for name in ("size", "tokens"))
        texts = embedded.groupBy("digest").agg(
            F.min("rank").alias("first"), F.count("*").alias("copies"), *embedding_aggs
        )
        nodes = store(texts.withColumn("node", monotonically_increasing_id()))
        leaves = _build_leaf_buckets(
            nodes.select("node", "size", "tokens"), settings, store
        )
        matches = store(
            _compare_leaf_buckets(
                leaves, nodes.select("node", "digest", "copies"), rows, settings, store
            )
        )

        roots = find_connected_components(matches.select("node", "root"), store)
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        n_links = col("copies") - 1 + coalesce("links", lit(0))
        linked_nodes = store(
            nodes.join(roots, "node", "left")
            .join(link_counts, "node", "left")
            .select(
                "digest",
                "first",
                coalesce("root", "node").alias("root"),
                n_links.alias("n_links"),
            )
        )
        leaders = store(
            linked_nodes.groupBy("root").agg(F.min("first").alias("leader"))
        )
        clusters = lookup_join(linked_nodes, leaders, ["root"], spread_by="digest")
        labeled = lookup_join(
            embedded.select("digest", "rank.*"), clusters, ["digest"], spread_by="key"
        )
        is_leader = (col("key") == col("leader.key")).alias("leads")
        return materialize(
            labeled.select(
                "doc_id",
                "key",
                col("leader.doc_id").alias("class_id"),
                "n_links",
                is_leader,
            )
        )


def _embed_documents(rows: DataFrame, shingle_words: int) -> DataFrame:
    def embed_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = hash_shingles(hash_words(texts), shingle_words)
        tokens = minhash_signatures(hashes, offsets, _TOKENS).ravel().view(np.int32)
        return to_struct_array(
            size=np.diff(offsets),
            tokens=to_list_array(tokens, _TOKENS * np.arange(len(offsets))),
        )

    embedding = map_texts(
        embed_batch, col("text"), "size long, tokens array<int>"
    ).alias("embedding")
    return rows.select("rank", "digest", embedding).select(
        "rank", "digest", "embedding.*"
    )


def _build_leaf_buckets(
    signatures: DataFrame, settings: SimilarityJoinSettings, store: Callable
) -> DataFrame:
    """Return each `node` of each leaf `bucket` with at least two members, and the bucket's number of `blocks`.

    A family of near-duplicates ends up in nearly the same bucket on every path. Buckets are therefore keyed by their
    smallest node, which merges most of these redundant buckets without losing any pair.
    """
    probes = [
        shiftright(col("tokens")[probe], 1).bitwiseAND(1)
        for probe in range(_PROBED_TOKENS)
    ]
    signatures = signatures.filter("size > 0").withColumn(
        "parities", sum(bit * (1 << i) for i, bit in enumerate(probes))
    )
    agreement = sum(
        (2 * avg(getbit("parities", lit(probe))) - 1) ** 2
        for probe in range(_PROBED_TOKENS)
    )
    should_stop = (F.count("*") <= settings.small_bucket) | (
        agreement >= _UNIFORM_SIMILARITY * _PROBED_TOKENS
    )

    leaves = []
    frontier = signatures.withColumn(
        "path", explode(sequence(lit(1), lit(settings.runs)))
    )
    for rounds_left in reversed(range(_ROUNDS)):
        for _ in range(_SPLITS_PER_ROUND):
            frontier = _split(frontier, settings.threshold)
        with scratch_tables(signatures.sparkSession) as round_store:
            members = round_store(frontier.select("path", "node", "size", "parities"))
            bucket_info = struct(
                F.min("node").alias("bucket"),
                (should_stop | lit(not rounds_left)).alias("is_leaf"),
            )
            buckets = (
                members.groupBy("path")
                .agg(when(F.count("*") > 1, bucket_info).alias("verdict"))
                .dropna()
            )
            labeled = store(
                members.join(round_store(buckets), "path").select(
                    "path", "node", "size", "verdict.*"
                )
            )
        leaves.append(labeled.filter("is_leaf").select("bucket", "node", "size"))
        pending = store(labeled.filter("NOT is_leaf").select("path", "node"))
        if pending.isEmpty():
            break
        frontier = pending.join(signatures, "node")
    all_leaves = store(reduce(DataFrame.union, leaves).distinct())
    block_counts = store(
        all_leaves.groupBy("bucket").agg(
            _blocks(F.count("*"), F.sum("size"), settings).alias("blocks")
        )
    )
    return lookup_join(all_leaves, block_counts, ["bucket"], spread_by="node")


def _blocks(
    n_texts: Column, n_shingles: Column, settings: SimilarityJoinSettings
) -> Column:
    return ceil(
        greatest(n_texts / settings.block_texts, n_shingles / settings.block_shingles)
    )


def _split(members: DataFrame, threshold: float) -> DataFrame:
    """Extend each path by 1 / `threshold` of the member's tokens on average, sampled by hashing the path alone."""
    uniform_sample = pmod(xxhash64("path"), lit(1 << 20)) / (1 << 20)
    branches = sequence(lit(1), floor(1 / threshold + uniform_sample).cast("int"))
    token = col("tokens")[pmod(xxhash64("path", "branch"), lit(_TOKENS)).cast("int")]
    return members.withColumn("branch", explode(branches)).withColumn(
        "path", xxhash64("path", "branch", token)
    )


def _compare_leaf_buckets(
    leaves: DataFrame,
    nodes: DataFrame,
    rows: DataFrame,
    settings: SimilarityJoinSettings,
    store: Callable,
) -> DataFrame:
    """Match all pairs within leaf buckets, returning rows of `node`, a partial `links` count and a connected `root`."""
    memberships = leaves.groupBy("node").agg(
        sort_array(collect_list(struct("bucket", "blocks"))).alias("leaves")
    )
    texts = rows.select("digest", "text").dropDuplicates(["digest"])
    if leaves.filter("blocks > 1").count() == 0:
        single_blocks = transform(
            "leaves", lambda leaf: _block_assignment(leaf.bucket, lit(0), leaf.blocks)
        )
        assignments = memberships.select(
            "node",
            single_blocks.alias("leaves"),
            lit(None).cast("long").alias("family"),
        )
        return _compare_tiles(
            texts.join(assignments.join(nodes, "node"), "digest"), settings
        )

    members = store(texts.join(memberships.join(nodes, "node"), "digest"))
    largest_bucket = array_max(
        transform("leaves", lambda leaf: struct(leaf.blocks, bitwise_not(leaf.bucket)))
    )
    with_family = members.select(
        "node",
        "copies",
        "text",
        largest_bucket.cast("struct<blocks: long, family: long>").alias("home"),
    )
    large_families = with_family.select("node", "copies", "text", "home.*").filter(
        "blocks > 1"
    )
    cores = store(
        find_family_cores(
            large_families, settings.threshold, settings.shingle_words, store
        )
    )
    assignments = _assign_blocks_by_core(
        leaves.drop("blocks").join(cores.drop("copies"), "node", "left"),
        settings,
        store,
    )

    core_totals = store(
        cores.groupBy("family").agg(
            F.sum("copies").alias("all_copies"), F.min("node").alias("root")
        )
    )
    core_links = lookup_join(cores, core_totals, ["family"], spread_by="node")
    matches = _compare_tiles(members.drop("leaves").join(assignments, "node"), settings)
    return matches.union(
        core_links.select("node", col("all_copies") - col("copies"), "root")
    )


def _block_assignment(bucket: Column, block: Column, n_partners: Column) -> Column:
    """Build a struct assigning a text to a `block` of a `bucket`, to be compared with blocks [0, `n_partners`)."""
    return struct(
        bucket.alias("bucket"),
        block.cast("long").alias("block"),
        n_partners.alias("partners"),
    )


def _assign_blocks_by_core(
    leaves: DataFrame, settings: SimilarityJoinSettings, store: Callable
) -> DataFrame:
    """Assign each bucket's largest core to dedicated trailing blocks, which are not compared with each other."""
    leaves = store(leaves)
    family_sizes = leaves.groupBy("bucket", "family").agg(
        F.count("*").alias("texts"), F.sum("size").alias("size")
    )
    largest_core = F.max(
        when(isnotnull("family"), struct("texts", "size", "family"))
    ).alias("core")
    buckets = family_sizes.groupBy("bucket").agg(
        F.sum("texts").alias("texts"), F.sum("size").alias("size"), largest_core
    )
    non_core_totals = (
        col(name) - coalesce(f"core.{name}", lit(0)) for name in ("texts", "size")
    )
    layout = buckets.select(
        "bucket",
        col("core.family").alias("core"),
        _blocks(col("core.texts"), col("core.size"), settings).alias("core_blocks"),
        _blocks(*non_core_totals, settings).alias("blocks"),
    )
    node_hash = xxhash64("node")
    bucket = col("bucket")
    blocks = col("blocks")
    core_block = _block_assignment(
        bucket, blocks + pmod(node_hash, "core_blocks"), blocks
    )
    non_core_block = _block_assignment(
        bucket, pmod(node_hash, blocks), blocks + coalesce("core_blocks", lit(0))
    )
    assignment = when(col("family") == col("core"), core_block).otherwise(
        non_core_block
    )
    assignments = sort_array(collect_list(assignment)).alias("leaves")
    return (
        lookup_join(leaves, store(layout), ["bucket"], spread_by="node")
        .groupBy("node", "family")
        .agg(assignments)
    )


def _compare_tiles(members: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    """Compare the original texts in each leaf bucket by brute force, with one tile (pair of blocks) per group."""
    members = members.select("*", posexplode("leaves").alias("place", "leaf")).filter(
        "leaf.partners > 0"
    )
    own_block = col("leaf.block")
    other_block = col("other")
    partner_blocks = explode(sequence(lit(0).cast("long"), col("leaf.partners") - 1))
    # Pairs within a core are already counted, so treat it as an earlier bucket. Its id is negative, unlike bucket ids.
    earlier_buckets = F.slice("leaves.bucket", 1, "place")
    earlier_buckets = when(isnull("family"), earlier_buckets).otherwise(
        array_append(earlier_buckets, col("family"))
    )
    tiles = members.withColumn("other", partner_blocks).select(
        _tile_key(col("leaf.bucket"), own_block, other_block).alias("tile"),
        signum(own_block - other_block).cast("int").alias("side"),
        earlier_buckets.alias("earlier_buckets"),
        *("node", "copies", "text"),
    )
    threshold = settings.threshold
    shingle_words = settings.shingle_words
    return tiles.groupBy("tile").applyInArrow(
        lambda tile: compare_tile(tile, threshold, shingle_words), TILE_RESULT_SCHEMA
    )


def _tile_key(bucket: Column, block_a: Column, block_b: Column) -> Column:
    return concat_ws(":", bucket, least(block_a, block_b), greatest(block_a, block_b))
