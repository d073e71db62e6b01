"""Extract the main text of web pages by removing boilerplate repeated across each host.

Each page is tokenized into a stream that holds every block's tag followed by its words. A suffix array over a host's
concatenated streams finds the token n-grams ("runs") shared by many distinct pages, which form the host's template.
Text covered by the template is removed, along with anything the markup labels as navigation, advertising or similar.

Large hosts are hash-partitioned into shards, each with its own suffix array. Duplicate and near-duplicate pages are
partitioned like any other row, but only one representative (the `witness` column) is counted. Per-shard counts
therefore sum exactly to the host's, and since thresholds apply only to those sums, partitioning never affects output.

An n-gram is removed from a marked article only if it occurs on a large fraction of the host's pages. When few pages
have text outside marked articles, it is therefore enough to count the candidates the shards propose: the n-grams of
those pages, plus the frequent ones. Otherwise, shards vote on all n-grams.

Votes are aggregated by slot in a per-host hash table, where a slot ID takes about two bytes to encode. A slot's total
is an upper bound on the votes of each n-gram in it, so only n-grams in slots that reach the threshold are counted
exactly, and unique n-grams are not shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    struct,
    xxhash64,
)

from clutchwork.llm.batches import map_texts, to_struct_array
from clutchwork.llm.corpus import read_corpus, sanitize_text
from clutchwork.llm.html_blocks import extract_text_blocks
from clutchwork.llm.html_regions import RegionRole
from clutchwork.llm.packed import (
    compress_texts,
    decompress_texts,
    downcast_unsigned,
    pack_records_by_group,
    unpack_records,
)
from clutchwork.llm.ragged import (
    to_list_array,
    interval_mask,
    locate,
    factorize,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    run_start_mask,
    segment_sum,
)
from clutchwork.llm.sketches import (
    SKETCH_SCHEMA,
    compute_minhash_sketches,
    deduplicate_by_sketch,
)
from clutchwork.llm.suffix_array import find_shared_prefix_runs, build_suffix_array
from clutchwork.llm.words import hash_words, to_utf8_bytes, window_hashes
from clutchwork.operators.joins import lookup_join
from clutchwork.session import materialize

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
_BYTES_PER_ROW = 200
# A token takes at least two bytes, so the load factor is at most two n-grams per slot.
_BYTES_PER_SLOT = 4
_SHARD_KEY = ("host", "shard")
# Each candidate is replicated to every shard as a row, which costs about as much as this many packed n-grams.
_CANDIDATE_COST = 16
_VARIANTS_SCHEMA = f"host string, shard long, content long, variant long, sketch {SKETCH_SCHEMA}, marked boolean"
_VOTES_SCHEMA = (
    "host string, shard long, shards long, host_pages long, unmarked long, "
    "gap_type string, piece long, gaps binary, pages binary"
)
_CANDIDATES_SCHEMA = "host string, shard long, slot long"
_COUNTS_SCHEMA = (
    "host string, shard long, host_pages long, piece long, runs binary, pages binary"
)
_TEMPLATE_SCHEMA = "host string, shard long, run long, in_articles boolean"


@dataclass(frozen=True)
class TemplateDetectionSettings:
    """Thresholds on the number and fraction of a host's distinct pages that must contain an n-gram to remove it.

    A host may have many templates and ads, so outside articles `sure_pages` pages suffice regardless of the fraction.
    Authors repeat and quote each other, so text marked as an article has stricter thresholds. Pages are near-duplicates
    if their non-boilerplate text reaches an estimated similarity of `near_copy_similarity` and has at least
    `near_copy_words` words. Text shared by shorter pages is too short to be an article.
    """

    run_tokens: int = 8
    min_pages: int = 2
    min_share: float = 0.4
    min_article_pages: int = 5
    min_article_share: float = 0.6
    shard_bytes: int = 3 << 20
    sure_pages: int = 8
    near_copy_similarity: float = 0.8
    near_copy_words: int = 25

    @property
    def slots_per_shard(self) -> int:
        """Number of slots in each partition (`piece`) of a host's vote table, which has one partition per shard."""
        return self.shard_bytes // _BYTES_PER_SLOT + 1

    def pages_needed(self, host_pages: int) -> tuple[float, float]:
        """Return the minimum distinct page counts for removing an n-gram, as (outside articles, inside articles)."""
        non_article_threshold = min(
            self.sure_pages, max(self.min_pages, self.min_share * host_pages)
        )
        return non_article_threshold, max(
            non_article_threshold,
            self.min_article_pages,
            self.min_article_share * host_pages,
        )


def extract_main_text(
    pages: DataFrame, rules: TemplateDetectionSettings = TemplateDetectionSettings()
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` of each row's `html`, with blocks joined by single spaces.

    Null, empty and boilerplate-only pages yield empty text. Duplicate and near-duplicate pages, including repeated
    rows, are counted once so that their shared content is not mistaken for a template. Pages whose URL has no host
    are cleaned using markup only. Pages are never truncated, and other columns are ignored.
    """
    pages_with_host = pages.select(
        "page_id",
        "url",
        _extract_host().alias("host"),
        sanitize_text("html").alias("html"),
    )
    host_bytes = F.sum(octet_length("html") + _BYTES_PER_ROW)
    large_hosts = (
        pages_with_host.groupBy("host")
        .agg(ceil(host_bytes / rules.shard_bytes).alias("shards"))
        .filter("shards > 1")
    )
    large_hosts = materialize(large_hosts)
    num_shards = coalesce("shards", lit(1))

    def replicate_to_shards(rows: DataFrame) -> DataFrame:
        with_shard_counts = lookup_join(rows, large_hosts, ["host"], spread_by=None)
        shard_ids = explode(sequence(lit(0).cast("long"), num_shards - 1))
        return with_shard_counts.withColumn("shard", shard_ids).withColumn(
            "shards", num_shards
        )

    def cogroup_with_pages(other: DataFrame):
        return _group_by_shard(sharded_pages).cogroup(_group_by_shard(other))

    sharded_pages = lookup_join(
        _tokenize_pages(pages_with_host, rules), large_hosts, ["host"], spread_by=None
    )
    sharded_pages = sharded_pages.withColumn(
        "shard", pmod(xxhash64("page_id", "url", "content"), num_shards)
    ).repartition(*_SHARD_KEY)

    contents = _aggregate_by_content(
        _group_by_shard(sharded_pages).applyInArrow(_list_variants, _VARIANTS_SCHEMA)
    )
    representatives = deduplicate_by_sketch(
        contents, "host", ["marked", "witness"], rules.near_copy_similarity
    )
    unmarked_counts = contents.groupBy("host").agg(F.sum("unmarked").alias("unmarked"))
    host_stats = (
        representatives.groupBy("host")
        .agg(count("*").alias("host_pages"))
        .join(unmarked_counts, "host")
    )
    shard_metadata = representatives.select(*_SHARD_KEY, "witness").unionByName(
        replicate_to_shards(host_stats), allowMissingColumns=True
    )
    votes = cogroup_with_pages(shard_metadata).applyInArrow(
        lambda shard, brief: _compute_shard_votes(shard, brief, rules), _VOTES_SCHEMA
    )
    candidates = votes.groupBy("host", "piece").applyInArrow(
        lambda piece: _select_candidates(piece, rules), _CANDIDATES_SCHEMA
    )
    shard_metadata = shard_metadata.unionByName(candidates, allowMissingColumns=True)
    counts = cogroup_with_pages(shard_metadata).applyInArrow(
        lambda shard, brief: _count_candidate_runs(shard, brief, rules), _COUNTS_SCHEMA
    )
    template = counts.groupBy("host", "piece").applyInArrow(
        lambda piece: _template(piece, rules), _TEMPLATE_SCHEMA
    )
    output_schema = (
        sharded_pages.select("page_id", "url").schema.toNullable().add("text", "string")
    )
    return cogroup_with_pages(template).applyInArrow(
        lambda shard, runs: _remove_boilerplate(shard, runs, rules), output_schema
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every web page in the corpus, with boilerplate removed."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def _extract_host() -> Column:
    return regexp_extract(lower(sanitize_text("url")), _HOST_PATTERN, 1)


def _tokenize_pages(
    pages_with_host: DataFrame, rules: TemplateDetectionSettings
) -> DataFrame:
    """Parse each page into a compressed token `stream` (one line per block), block `roles` and a `content` hash.

    `content` hashes the non-boilerplate text, and `sketch` is that text's MinHash sketch for near-duplicate detection.
    `variant` hashes the stream and roles, which can differ between pages with the same content.
    """

    def parse_batch(pages: pa.Array) -> pa.Array:
        page_blocks = [extract_text_blocks(html) for html in pages.to_pylist()]
        content_texts = [
            " ".join(text for _, text, role in blocks if role != RegionRole.FURNITURE)
            for blocks in page_blocks
        ]
        return to_struct_array(
            stream=compress_texts(
                "\n".join(f"<{tag}> {text}" for tag, text, _ in blocks)
                for blocks in page_blocks
            ),
            roles=pa.array(
                [bytes(block.role for block in blocks) for blocks in page_blocks]
            ),
            content=hash_words(
                pa.array([f">{text.replace(' ', '')}" for text in content_texts])
            ).hashes.view(np.int64),
            sketch=compute_minhash_sketches(
                pa.array(content_texts), rules.near_copy_words
            ),
        )

    parsed_schema = f"stream binary, roles binary, content long, sketch {SKETCH_SCHEMA}"
    parsed = map_texts(parse_batch, col("html"), parsed_schema).alias("parsed")
    streams = pages_with_host.select("page_id", "url", "host", parsed).select(
        "page_id", "url", "host", "parsed.*"
    )
    return streams.withColumn("variant", xxhash64("stream", "roles"))


def _group_by_shard(rows: DataFrame) -> GroupedData:
    # All passes over the pages reuse one shuffle, but each needs fresh aliases to avoid ambiguous column references.
    return rows.select(*(col(name).alias(name) for name in rows.columns)).groupBy(
        *_SHARD_KEY
    )


def _aggregate_by_content(variants: DataFrame) -> DataFrame:
    """Return a candidate representative (`witness`), its shard and the `unmarked` variant count per host and content."""
    first_variant = F.min(
        struct("marked", col("variant").alias("witness"), "shard", "sketch")
    ).alias("first")
    aggregated = variants.groupBy("host", "content").agg(
        first_variant, count_if(~col("marked")).alias("unmarked")
    )
    return aggregated.select("host", "first.*", "unmarked")


class _TokenStreams:
    """The concatenated token streams of a batch of pages, with the hash of the n-gram starting at each token."""

    def __init__(self, pages: pa.Table, run_tokens: int):
        self.texts = decompress_texts(pages["stream"])
        self.tokens = hash_words(self.texts)
        self.page = offsets_to_segment_ids(self.tokens.offsets)
        self.runs = window_hashes(self.tokens.hashes, run_tokens).view(np.int64)
        self.run_fits = (
            np.arange(len(self.page)) + run_tokens <= self.tokens.offsets[self.page + 1]
        )

    def starts_of(self, runs: np.ndarray) -> np.ndarray:
        """Return the token positions at which any n-gram in `runs` starts."""
        return np.flatnonzero((locate(np.sort(runs), self.runs) >= 0) & self.run_fits)


class _RunCounter:
    """Counts a shard's representative pages containing each n-gram. N-grams found only in duplicates count as 0."""

    def __init__(self, shard: pa.Table, brief: pa.Table, run_tokens: int):
        pages = _deduplicate_variants(shard)
        self._run_tokens = run_tokens
        self._streams = _TokenStreams(pages, run_tokens)
        self._is_witness = np.isin(
            pages["variant"].to_numpy(), brief["witness"].drop_null().to_numpy()
        )
        self.witnesses = int(self._is_witness.sum())

    def of_all_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all n-grams in the shard and their page counts."""
        tokens = self._streams.tokens.hashes
        suffixes = build_suffix_array(tokens)
        suffixes = suffixes[self._streams.run_fits[suffixes]]
        return self._counted(
            suffixes, find_shared_prefix_runs(tokens, suffixes, self._run_tokens)
        )

    def of_slots(
        self, slots: np.ndarray, table_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard's n-grams that hash to `slots` and their page counts."""
        starts = np.flatnonzero(
            (locate(np.sort(slots), self._streams.runs % table_size) >= 0)
            & self._streams.run_fits
        )
        starts = starts[np.argsort(self._streams.runs[starts])]
        return self._counted(starts, run_offsets(self._streams.runs[starts]))

    def may_reach(
        self, page_counts: np.ndarray, host_pages: int, rules: TemplateDetectionSettings
    ) -> np.ndarray:
        """Return a mask of the n-grams that would reach the threshold if every page in the other shards had them.

        For a single-shard host, these n-grams are exactly the template.
        """
        return (
            page_counts + host_pages - self.witnesses
            >= rules.pages_needed(host_pages)[0]
        )

    def _counted(
        self, starts: np.ndarray, group_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        page_indices = self._streams.page[starts]
        num_pages = len(self._is_witness)
        run_page_keys = np.sort(
            (offsets_to_segment_ids(group_offsets) * num_pages + page_indices)[
                self._is_witness[page_indices]
            ]
        )
        page_counts = np.bincount(
            run_page_keys[run_start_mask(run_page_keys)] // num_pages,
            minlength=len(group_offsets) - 1,
        )
        return self._streams.runs[starts[group_offsets[:-1]]], page_counts


def _deduplicate_variants(shard: pa.Table) -> pa.Table:
    return shard.take(np.unique(shard["variant"].to_numpy(), return_index=True)[1])


def _is_fully_marked(pages: pa.Table) -> np.ndarray:
    """Return a mask of the pages that contain only article and boilerplate blocks."""
    return np.array(
        [
            set(roles) <= {RegionRole.ARTICLE, RegionRole.FURNITURE}
            for roles in pages["roles"].to_pylist()
        ],
        bool,
    )


def _list_variants(shard: pa.Table) -> pa.Table:
    pages = _deduplicate_variants(
        shard.select([*_SHARD_KEY, "content", "variant", "sketch", "roles"])
    )
    return pages.drop_columns("roles").append_column(
        "marked", pa.array(_is_fully_marked(pages))
    )


def _get_host_stats(brief: pa.Table) -> dict:
    """Return the host statistics row of the shard metadata. Other rows hold a representative or a candidate slot."""
    return brief.filter(brief["host_pages"].is_valid()).to_pylist()[0]


def _should_count_all_runs(host_stats: dict) -> bool:
    """Return whether counting all n-grams is cheaper than proposing candidates. Both produce the same output."""
    return (
        host_stats["unmarked"] * host_stats["shards"] * _CANDIDATE_COST
        > host_stats["host_pages"]
    )


def _rows(host_stats: dict, constant_columns: tuple[str, ...], **columns) -> pa.Table:
    num_rows = len(next(iter(columns.values())))
    return pa.table(
        {name: pa.repeat(host_stats[name], num_rows) for name in constant_columns}
        | columns
    )


def _compute_shard_votes(
    shard: pa.Table, brief: pa.Table, rules: TemplateDetectionSettings
) -> pa.Table:
    """Compute this shard's votes for each partition of the host's vote table, with slots sorted and delta-encoded."""
    host_stats = _get_host_stats(brief)
    vote_fn = (
        _vote_for_all_runs
        if _should_count_all_runs(host_stats)
        else _vote_for_frequent_runs
    )
    runs, votes = vote_fn(
        shard if host_stats["host"] else shard[:0],
        brief,
        host_stats["host_pages"],
        rules,
    )
    order = np.argsort(slots := runs % (host_stats["shards"] * rules.slots_per_shard))
    partition_ids, local_slots = np.divmod(slots[order], rules.slots_per_shard)
    deltas = downcast_unsigned(
        np.where(
            run_start_mask(partition_ids), local_slots, np.diff(local_slots, prepend=0)
        )
    )
    (unique_partition_ids, packed_deltas), (_, packed_votes) = pack_records_by_group(
        partition_ids, deltas
    ), pack_records_by_group(partition_ids, votes[order])
    constant_columns = (*_SHARD_KEY, "shards", "host_pages", "unmarked", "gap_type")
    return _rows(
        host_stats | {"gap_type": deltas.dtype.name},
        constant_columns,
        piece=unique_partition_ids,
        gaps=packed_deltas,
        pages=packed_votes,
    )


def _vote_for_all_runs(
    shard: pa.Table, brief: pa.Table, host_pages: int, rules: TemplateDetectionSettings
) -> tuple[np.ndarray, ...]:
    """Return all n-grams that could reach the removal threshold and their page counts."""
    counter = _RunCounter(shard, brief, rules.run_tokens)
    runs, page_counts = counter.of_all_runs()
    is_candidate = counter.may_reach(page_counts, host_pages, rules)
    return runs[is_candidate], page_counts[is_candidate]


def _vote_for_frequent_runs(
    shard: pa.Table, brief: pa.Table, host_pages: int, rules: TemplateDetectionSettings
) -> tuple[np.ndarray, ...]:
    """Return the shard's frequent n-grams with their page counts, and all n-grams of unmarked pages with maximum votes.

    An n-gram is frequent if it reaches half of `min_article_share` within this shard.
    """
    counter = _RunCounter(
        shard if host_pages >= rules.min_article_pages else shard[:0],
        brief,
        rules.run_tokens,
    )
    runs, page_counts = counter.of_all_runs()
    is_frequent = page_counts >= max(1, rules.min_article_share / 2 * counter.witnesses)
    unmarked_streams = _TokenStreams(
        shard.filter(~_is_fully_marked(shard)), rules.run_tokens
    )
    unmarked_runs = np.unique(unmarked_streams.runs[unmarked_streams.run_fits])
    return np.append(runs[is_frequent], unmarked_runs), np.append(
        page_counts[is_frequent], np.full(len(unmarked_runs), host_pages)
    )


def _select_candidates(piece: pa.Table, rules: TemplateDetectionSettings) -> pa.Table:
    """Select a partition's slots that have enough votes, with a row for each shard that must count their n-grams."""
    host_stats = piece.drop_columns(["gaps", "pages"])[:1].to_pylist()[0]
    deltas_by_shard = map(
        np.frombuffer, piece["gaps"].to_pylist(), piece["gap_type"].to_pylist()
    )
    local_slots = [deltas.cumsum(dtype=np.int64) for deltas in deltas_by_shard]
    slots = host_stats["piece"] * rules.slots_per_shard + np.concatenate(local_slots)
    slot_codes, _ = factorize(slots)
    votes = np.bincount(slot_codes, unpack_records(piece["pages"], np.int64))[
        slot_codes
    ]
    if _should_count_all_runs(host_stats):
        source_shards = np.repeat(
            piece["shard"].to_numpy(), list(map(len, local_slots))
        )
        meets_threshold = votes >= rules.pages_needed(host_stats["host_pages"])[0]
        return _rows(
            host_stats,
            ("host",),
            shard=source_shards[meets_threshold],
            slot=slots[meets_threshold],
        )
    # Shards that did not vote for an n-gram contribute under half of min_article_share, so votes must cover the rest.
    slots = np.unique(
        slots[votes >= rules.min_article_share / 2 * host_stats["host_pages"]]
    )
    shard_ids = np.arange(host_stats["shards"])
    return _rows(
        host_stats,
        ("host",),
        shard=np.repeat(shard_ids, len(slots)),
        slot=np.tile(slots, len(shard_ids)),
    )


def _count_candidate_runs(
    shard: pa.Table, brief: pa.Table, rules: TemplateDetectionSettings
) -> pa.Table:
    """Compute this shard's partial counts of the candidate n-grams, packed into one hash partition per shard."""
    host_stats = _get_host_stats(brief)
    candidate_slots = brief["slot"].drop_null().to_numpy()
    counter = _RunCounter(
        shard if len(candidate_slots) else shard[:0], brief, rules.run_tokens
    )
    runs, page_counts = counter.of_slots(
        candidate_slots, host_stats["shards"] * rules.slots_per_shard
    )
    is_candidate = counter.may_reach(page_counts, host_stats["host_pages"], rules)
    runs, page_counts, partition_ids = (
        runs[is_candidate],
        page_counts[is_candidate].astype(np.int32),
        runs[is_candidate] % host_stats["shards"],
    )
    (unique_partition_ids, runs), (_, page_counts) = pack_records_by_group(
        partition_ids, runs
    ), pack_records_by_group(partition_ids, page_counts)
    return _rows(
        host_stats,
        (*_SHARD_KEY, "host_pages"),
        piece=unique_partition_ids,
        runs=runs,
        pages=page_counts,
    )


def _template(piece: pa.Table, rules: TemplateDetectionSettings) -> pa.Table:
    """Return each shard's n-grams that meet the host-wide threshold, flagging those also removed from articles."""
    host_stats = piece.select(["host", "host_pages"])[:1].to_pylist()[0]
    runs = unpack_records(piece["runs"], np.int64)
    shard_ids = np.repeat(
        piece["shard"].to_numpy(),
        pc.binary_length(piece["runs"]).to_numpy() // runs.itemsize,
    )
    run_codes, _ = factorize(runs)
    page_counts = np.bincount(run_codes, unpack_records(piece["pages"], np.int32))[
        run_codes
    ]
    is_template, is_article_template = (
        page_counts >= threshold
        for threshold in rules.pages_needed(host_stats["host_pages"])
    )
    return _rows(
        host_stats,
        ("host",),
        shard=shard_ids[is_template],
        run=runs[is_template],
        in_articles=is_article_template[is_template],
    )


def _remove_boilerplate(
    shard: pa.Table, template: pa.Table, rules: TemplateDetectionSettings
) -> pa.Table:
    streams = _TokenStreams(shard, rules.run_tokens)
    text_bytes, _ = to_utf8_bytes(streams.texts)
    is_tag = (text_bytes[streams.tokens.starts - 1] == ord("\n")) | run_start_mask(
        streams.page
    )
    token_roles = np.frombuffer(b"".join(shard["roles"].to_pylist()), np.uint8)[
        np.cumsum(is_tag) - 1
    ]

    def get_coverage_mask(runs: pa.Table) -> np.ndarray:
        starts = streams.starts_of(runs["run"].to_numpy())
        return interval_mask(starts, starts + rules.run_tokens, len(is_tag)) & ~is_tag

    article_template = template.filter(template["in_articles"])
    is_repeated = np.where(
        token_roles == RegionRole.ARTICLE,
        get_coverage_mask(article_template),
        get_coverage_mask(template),
    )
    is_boilerplate = (token_roles == RegionRole.FURNITURE) | _filter_removable_spans(
        is_repeated, is_tag, rules.run_tokens
    )
    return shard.select(["page_id", "url"]).append_column(
        "text", _join_retained_words(streams, ~is_tag & ~is_boilerplate)
    )


def _filter_removable_spans(
    is_repeated: np.ndarray, is_tag: np.ndarray, run_tokens: int
) -> np.ndarray:
    """Return a mask of the repeated spans that cover a whole block or are at least `run_tokens` long.

    This preserves a common first or last word of an article that is only adjacent to the template.
    """
    span_offsets = run_offsets(is_repeated)
    lengths = np.diff(span_offsets)
    ends_block = np.append(is_tag, True)[span_offsets[1:]]
    return is_repeated & np.repeat(
        (lengths >= run_tokens) | (is_tag[span_offsets[:-1] - 1] & ends_block), lengths
    )


def _join_retained_words(streams: _TokenStreams, keep_mask: np.ndarray) -> pa.Array:
    words = pc.ascii_split_whitespace(streams.texts).flatten()
    words = words.filter(pc.not_equal(words, "")).filter(keep_mask)
    return pc.binary_join(
        to_list_array(
            words, lengths_to_offsets(segment_sum(keep_mask, streams.tokens.offsets))
        ),
        " ",
    )
