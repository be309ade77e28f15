"""Extracts the main text of web pages by detecting content repeated across the pages of a host.

Each page is tokenized into words and block markers, and the pages of a host are concatenated into
one token stream. A suffix array over that stream finds long substrings that occur on several
distinct pages. A block covered by such substrings is boilerplate if its template slot (DOM path)
holds mostly repeated blocks, or if it appears on nearly every page. A paragraph that a few articles
happen to share is therefore kept, as is every unique sequence of blocks.

A large host does not fit in one task, so it is split into partitions that each build a suffix
array. Partitions only collect statistics: substrings are recounted by hash across the whole host,
and so are blocks, slots and pages. The extracted text is thus independent of the partitioning.

Repetition cannot detect user comments, or any boilerplate on a single-page host. Markup heuristics
cover these cases: blocks marked up as boilerplate, or outside a marked article, are also removed.
"""

from __future__ import annotations

from collections.abc import Callable, Container, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from starmart.llm.batches import (
    TokenizedTexts,
    concat_ranges,
    hash_ngrams,
    splitmix64,
    iter_text_slices,
)
from starmart.llm.html_blocks import TextBlock, Zone, extract_text_blocks
from starmart.llm.rows import text_or_empty
from starmart.llm.suffix_arrays import count_pages_sharing_substrings
from starmart.operators.keys import aggregate_by_key
from starmart.runtime.scratch import replace_materialized, materialize, release

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"

# A slot is part of the site template if more than this fraction of its words is in repeated blocks.
_TEMPLATE_SHARE = 2 / 3

# A block is site-wide if it appears on this fraction of pages and on a minimum number of pages.
# Text marked up as article content is likely to be main text, so its minimum is higher.
_SITE_WIDE_SHARE = 0.8
_SITE_WIDE_PAGES = 3
_SITE_WIDE_ARTICLES = 8

# A substring is common in a partition if it appears on this fraction of the partition's pages.
_COMMON_SHARE = _SITE_WIDE_SHARE / 2

# One row per block. `wording` is a hash of the block's slot and text, and `content` is a hash of
# the page's main text. `is_vouched_for` is true inside a main or article element. `n_sharing` is
# the number of pages in the partition that share most of the block. For a split host, the first
# row of each partition lists the hashes of that partition's `common` substrings.
_BLOCK_STATS_SCHEMA = pa.schema(
    {
        "host": pa.int64(),
        "page": pa.int64(),
        "content": pa.int64(),
        "block_no": pa.int32(),
        "wording": pa.int64(),
        "slot": pa.int64(),
        "is_main": pa.bool_(),
        "is_vouched_for": pa.bool_(),
        "n_words": pa.int32(),
        "n_sharing": pa.int32(),
        "is_split": pa.bool_(),
        "common": pa.list_(pa.int64()),
    }
)

# One row per block of a split host, with the hashes of all `substrings` that overlap the block.
_HASHED_BLOCKS_SCHEMA = pa.schema(
    {
        "host": pa.int64(),
        "page": pa.int64(),
        "content": pa.int64(),
        "block_no": pa.int32(),
        "wording": pa.int64(),
        "is_vouched_for": pa.bool_(),
        "n_words": pa.int32(),
        "substrings": pa.list_(pa.int64()),
    }
)


def extract_main_text(
    pages: DataFrame,
    min_tokens: int = 8,
    trust_markup: bool = True,
    part_pages: int = 400,
    part_bytes: int = 8 << 20,
) -> DataFrame:
    """Return `page_id`, `url` and `text` per input row, with one main block of `html` per line.

    A repeated substring must span at least `min_tokens` words and block markers. If `trust_markup`
    is false, only repetition is used. Hosts are split into partitions of about `part_pages` pages
    or `part_bytes` bytes, which bounds task memory and does not affect the result.

    Null, empty and boilerplate-only pages produce empty text. Pages with a null URL or no host are
    grouped together. Pages with identical text are counted once, so duplicate rows are not mistaken
    for boilerplate, and all of them are returned. IDs may be null; other columns are ignored.
    """
    keyed_pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        text_or_empty("html").alias("html"),
        xxhash64(regexp_extract(lower(text_or_empty("url")), _HOST_PATTERN, 1)).alias(
            "host"
        ),
    ).withColumn("page", xxhash64("host", "page_id", "html"))

    block_stats = _compute_block_stats(
        keyed_pages, min_tokens, trust_markup, part_pages, part_bytes
    )
    host_sharing = _count_cross_partition_sharing(
        keyed_pages, block_stats, min_tokens, trust_markup
    )
    boilerplate = _find_boilerplate(block_stats, host_sharing, min_tokens)
    removed_blocks = block_stats.where("is_main").join(boilerplate, boilerplate.columns)
    removed_blocks = removed_blocks.groupBy("host", "page").agg(
        collect_set("block_no").alias("covered")
    )
    removed_blocks = replace_materialized(block_stats, removed_blocks)
    release(boilerplate)

    @arrow_udf("string")
    def build_main_text(htmls: pa.Array, block_nos: pa.Array) -> pa.Array:
        removed = (set(numbers or ()) for numbers in block_nos.to_pylist())
        texts = map(
            _join_remaining_blocks,
            (_parse_page(html, trust_markup) for html in htmls),
            removed,
        )
        return pa.array(texts, pa.string())

    text = build_main_text("html", "covered").alias("text")
    return keyed_pages.join(removed_blocks, ["host", "page"], "left").select(
        "page_id", "url", text
    )


def _parse_page(html: pa.Scalar, trust_markup: bool) -> list[TextBlock]:
    blocks = extract_text_blocks(html.as_py())
    return (
        blocks
        if trust_markup
        else [block._replace(zone=Zone.UNMARKED) for block in blocks]
    )


def _flag_main_blocks(page: list[TextBlock]) -> list[bool]:
    """Flag the blocks in the page's highest-ranked zone. `Zone.FURNITURE` is never flagged."""
    top_zone = max([Zone.UNMARKED, *(block.zone for block in page)])
    return [block.zone == top_zone for block in page]


def _join_remaining_blocks(page: list[TextBlock], removed: Container[int] = ()) -> str:
    main_blocks = compress(enumerate(page), _flag_main_blocks(page))
    return "\n".join(
        block.text for block_no, block in main_blocks if block_no not in removed
    )


def _find_boilerplate(
    block_stats: DataFrame, host_sharing: DataFrame, min_tokens: int
) -> DataFrame:
    """Return `host`, `wording` and `is_vouched_for` of blocks to remove, using host-level counts."""
    blocks = block_stats.groupBy(
        "host", "slot", "wording", "is_vouched_for", "n_words"
    ).agg(
        F.sum("n_words").alias("words"),
        F.max("n_sharing").alias("n_in_part"),
        count_distinct("content").alias("n_identical"),
    )
    n_sharing = greatest("n_in_part", "n_in_host")
    is_covered = (n_sharing > 1) | (col("n_words") + 1 >= min_tokens)
    n_sharing = greatest(n_sharing, when(is_covered, col("n_identical"))).alias(
        "n_sharing"
    )
    blocks = blocks.join(host_sharing, ["host", "wording", "is_vouched_for"], "left")
    blocks = blocks.select(
        "host", "slot", "wording", "is_vouched_for", "words", n_sharing
    )
    blocks = replace_materialized(host_sharing, blocks)

    repeated_words = F.sum(when(col("n_sharing") > 1, col("words"))).alias(
        "repeated_words"
    )
    slots = aggregate_by_key(
        blocks, ["host", "slot"], F.sum("words").alias("slot_words"), repeated_words
    )
    max_slot_words = aggregate_by_key(
        slots, ["host"], F.max("slot_words").alias("most_words")
    )
    distinct_pages = block_stats.select("host", "content").distinct()
    page_counts = aggregate_by_key(
        distinct_pages, ["host"], count("*").alias("n_pages")
    )

    # The slot with the most words is the body text, even on a small site of near-duplicate pages.
    is_template = expr("slot_words < most_words") & (
        col("repeated_words") > _TEMPLATE_SHARE * col("slot_words")
    )
    slots = (
        slots.join(max_slot_words, "host")
        .join(page_counts, "host")
        .withColumn("is_template", is_template)
    )
    min_pages = when(col("is_vouched_for"), _SITE_WIDE_ARTICLES).otherwise(
        _SITE_WIDE_PAGES
    )
    page_fraction = col("n_sharing") / col("n_pages")
    is_site_wide = (col("n_sharing") >= min_pages) & (page_fraction >= _SITE_WIDE_SHARE)
    repeated_blocks = blocks.where("n_sharing > 1").join(slots, ["host", "slot"])
    boilerplate = repeated_blocks.where(
        expr("is_template AND NOT is_vouched_for") | is_site_wide
    )
    return replace_materialized(
        blocks, boilerplate.select("host", "wording", "is_vouched_for")
    )


def _count_cross_partition_sharing(
    keyed_pages: DataFrame, block_stats: DataFrame, min_tokens: int, trust_markup: bool
) -> DataFrame:
    """Count the pages in all partitions that share most of each block of a split host.

    Returns `n_in_host` per `wording`. All blocks contribute to the counts, regardless of zone.
    """
    split_hosts = materialize(_find_split_hosts(block_stats, min_tokens))
    common_hashes = materialize(
        block_stats.select("host", explode("common").alias("substring")).distinct()
    )
    pages = keyed_pages.join(split_hosts, "host", "semi").select("host", "page", "html")
    hashed_blocks = pages.mapInArrow(
        _make_block_hasher(min_tokens, trust_markup),
        from_arrow_schema(_HASHED_BLOCKS_SCHEMA),
    )
    substrings = posexplode("substrings").alias("last", "substring")
    occurrences = (
        hashed_blocks.join(split_hosts, "host")
        .select("*", substrings)
        .where("substring IS NOT NULL")
    )
    occurrences = occurrences.join(
        common_hashes.withColumn("is_common", lit(True)), ["host", "substring"], "left"
    )
    occurrences = replace_materialized(
        common_hashes,
        occurrences.where("needs_all OR is_common").drop("substrings", "is_common"),
    )
    release(split_hosts)

    page_substrings = occurrences.select("host", "substring", "content").distinct()
    shared_substrings = page_substrings.groupBy("host", "substring").agg(
        count("*").alias("n_pages")
    )
    shared_substrings = materialize(shared_substrings.where("n_pages > 1"))
    hits = occurrences.where("needs_all OR is_vouched_for").join(
        shared_substrings, ["host", "substring"]
    )
    blocks = hits.groupBy(
        "host", "page", "block_no", "wording", "is_vouched_for", "n_words"
    )
    blocks = blocks.agg(collect_set(struct("last", "n_pages")).alias("hits"))

    @arrow_udf("long")
    def count_sharing_pages(hits: pa.Array, n_words: pa.Array) -> pa.Array:
        lengths = n_words.to_numpy()
        flat_hits = hits.flatten()
        offsets = np.append(0, np.cumsum(lengths + min_tokens - 1))
        ends = (
            offsets[:-1].repeat(hits.value_lengths().to_numpy())
            + flat_hits.field("last").to_numpy()
        )
        counts_by_end = np.ones(offsets[-1], np.int32)
        counts_by_end[ends] = flat_hits.field("n_pages").to_numpy()
        window_max = sliding_window_view(counts_by_end, min_tokens).max(axis=1)
        return pa.array(
            _compute_lower_medians(
                window_max[concat_ranges(offsets[:-1], lengths)], lengths
            )
        )

    blocks = blocks.withColumn("n_sharing", count_sharing_pages("hits", "n_words"))
    grouped_blocks = blocks.groupBy("host", "wording", "is_vouched_for")
    host_sharing = replace_materialized(
        occurrences, grouped_blocks.agg(F.max("n_sharing").alias("n_in_host"))
    )
    release(shared_substrings)
    return host_sharing


def _find_split_hosts(block_stats: DataFrame, min_tokens: int) -> DataFrame:
    """Return each split `host` with `needs_all`: whether to count all substrings or only common ones.

    If all main text is inside main or article elements, only site-wide blocks can be removed, and a
    site-wide substring is common in at least one partition, so counting common substrings suffices.
    There are two exceptions: this may not hold if most pages are duplicates, and a short block on
    nearly every page is removed as soon as any two pages share a substring that overlaps it.
    """
    split_stats = block_stats.where("is_split")
    distinct_pages = split_stats.groupBy("host", "content").agg(
        count_if(col("block_no") == 0).alias("n_copies"),
        bool_or(expr("is_main AND NOT is_vouched_for")).alias("is_open"),
    )
    hosts = distinct_pages.groupBy("host").agg(
        count("*").alias("n_pages"),
        F.sum("n_copies").alias("n_copies"),
        bool_or("is_open").alias("is_open"),
    )
    short_blocks = split_stats.where(
        col("is_vouched_for") & (col("n_words") + 1 < min_tokens)
    )
    short_blocks = short_blocks.groupBy("host", "wording").agg(
        count("*").alias("n_blocks"), F.max("n_sharing").alias("n_sharing")
    )
    short_blocks = (
        short_blocks.where("n_sharing = 1")
        .groupBy("host")
        .agg(F.max("n_blocks").alias("n_short"))
    )
    is_mostly_duplicates = _COMMON_SHARE * col("n_copies") > _SITE_WIDE_SHARE * col(
        "n_pages"
    )
    has_frequent_short_block = (
        zeroifnull("n_short") / col("n_pages") >= _SITE_WIDE_SHARE
    )
    needs_all = col("is_open") | is_mostly_duplicates | has_frequent_short_block
    return hosts.join(short_blocks, "host", "left").select(
        "host", needs_all.alias("needs_all")
    )


def _make_block_hasher(min_tokens: int, trust_markup: bool) -> Callable:
    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[rows]
            for full_batch in batches
            for rows in iter_text_slices(full_batch["html"])
        ):
            pages = [_parse_page(html, trust_markup) for html in batch["html"]]
            if any(pages):
                words, n_blocks, columns = _extract_block_features(pages)
                for name in ("host", "page"):
                    columns[name] = batch[name].to_numpy().repeat(n_blocks)
                columns["substrings"] = _hash_substrings(
                    words, columns["slot"], n_blocks, min_tokens
                )
                yield pa.record_batch(
                    {name: columns[name] for name in _HASHED_BLOCKS_SCHEMA.names},
                    _HASHED_BLOCKS_SCHEMA,
                )

    return hash_blocks


def _compute_block_stats(
    keyed_pages: DataFrame,
    min_tokens: int,
    trust_markup: bool,
    part_pages: int,
    part_bytes: int,
) -> DataFrame:
    size_ratio = greatest(
        count("*") / part_pages, F.sum(octet_length("html")) / part_bytes
    )
    hosts = keyed_pages.groupBy("host").agg(ceil(size_ratio).alias("n_parts"))
    large_hosts = materialize(hosts.where("n_parts > 1"))
    partition_id = pmod("page", coalesce("n_parts", lit(1))).alias("part")
    is_split = col("n_parts").isNotNull().alias("is_split")
    partitioned_pages = keyed_pages.join(large_hosts, "host", "left").select(
        "host", partition_id, is_split, "page", "html"
    )
    block_stats = partitioned_pages.groupBy("host", "part").applyInArrow(
        _make_partition_analyzer(min_tokens, trust_markup),
        from_arrow_schema(_BLOCK_STATS_SCHEMA),
    )
    return replace_materialized(large_hosts, block_stats)


def _make_partition_analyzer(min_tokens: int, trust_markup: bool) -> Callable:
    def analyze_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Analyze one partition, deduplicating by page key so duplicate rows use no extra memory."""
        pages = {}
        for batch in batches:
            for key, html in zip(batch["page"].to_pylist(), batch["html"]):
                if key not in pages:
                    pages[key] = _parse_page(html, trust_markup)
        if pages := {key: page for key, page in pages.items() if page}:
            host, is_split = (batch[name][0].as_py() for name in ("host", "is_split"))
            yield _analyze_partition(host, is_split, pages, min_tokens)

    return analyze_batches


def _extract_block_features(
    pages: list[list[TextBlock]],
) -> tuple[TokenizedTexts, np.ndarray, dict]:
    """Return the tokenized blocks, the block count per page, and the per-block feature columns."""
    blocks = [block for page in pages for block in page]
    n_blocks = np.array([len(page) for page in pages])
    content_hashes = [
        xxh3_64_intdigest(_join_remaining_blocks(page).encode()) >> 1 for page in pages
    ]
    words = TokenizedTexts.of(pa.array([block.text for block in blocks], pa.string()))
    columns = {
        "content": np.repeat(content_hashes, n_blocks),
        "block_no": concat_ranges(np.zeros_like(n_blocks), n_blocks),
        "wording": [
            xxh3_64_intdigest(block.text.encode(), block.slot) >> 1 for block in blocks
        ],
        "slot": np.array([block.slot for block in blocks]),
        "is_main": [is_main for page in pages for is_main in _flag_main_blocks(page)],
        "is_vouched_for": [block.zone >= Zone.MAIN for block in blocks],
        "n_words": words.lengths,
    }
    return words, n_blocks, columns


def _analyze_partition(
    host: int, is_split: bool, pages: dict[int, list[TextBlock]], min_tokens: int
) -> pa.RecordBatch:
    """Compute per-block repetition statistics from the suffix array of one partition."""
    words, n_blocks, columns = _extract_block_features(list(pages.values()))
    slots = columns["slot"]
    content_hashes = columns["content"]
    distinct_hashes, page_indices = np.unique(
        content_hashes[columns["block_no"] == 0], return_inverse=True
    )
    pages_per_word = _count_pages_per_word(
        words, slots, n_blocks, page_indices, min_tokens
    )

    common_hashes = np.empty(0, np.int64)
    if is_split:
        min_pages = _COMMON_SHARE * len(distinct_hashes)
        has_common = np.maximum.reduceat(pages_per_word, words.starts) >= min_pages
        substrings = _hash_substrings(words, slots, n_blocks, min_tokens).filter(
            has_common
        )
        common_hashes = _find_common_substrings(
            substrings, content_hashes[has_common], min_pages
        )
    columns |= {
        "host": np.full(len(slots), host),
        "page": np.repeat(list(pages), n_blocks),
        "n_sharing": _compute_lower_medians(pages_per_word, words.lengths),
        "is_split": np.full(len(slots), is_split),
        "common": pa.ListArray.from_arrays(
            np.append(0, np.full(len(slots), len(common_hashes))), common_hashes
        ),
    }
    return pa.record_batch(
        {name: columns[name] for name in _BLOCK_STATS_SCHEMA.names}, _BLOCK_STATS_SCHEMA
    )


def _compute_lower_medians(
    pages_per_word: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return, per block, the highest page count reached by more than half of its words."""
    sorted_by_block = np.sort(
        np.repeat(np.arange(len(lengths)) << 32, lengths) | pages_per_word
    )
    return (
        sorted_by_block[np.cumsum(lengths) - lengths + (lengths - 1) // 2] & 0xFFFFFFFF
    )


def _find_common_substrings(
    substrings: pa.Array, content_hashes: np.ndarray, min_pages: float
) -> np.ndarray:
    """Return the substring hashes that occur with at least `min_pages` distinct `content_hashes`."""
    content_hashes = content_hashes.repeat(substrings.value_lengths().to_numpy())
    occurrences = pa.table(
        {"substring": substrings.flatten(), "content": content_hashes}
    ).drop_null()
    page_substrings = occurrences.group_by(
        occurrences.column_names, use_threads=False
    ).aggregate([])
    hashes, n_pages = np.unique(
        page_substrings["substring"].to_numpy(), return_counts=True
    )
    return hashes[n_pages >= min_pages]


def _count_pages_per_word(
    words: TokenizedTexts,
    slots: np.ndarray,
    n_blocks: np.ndarray,
    page_indices: np.ndarray,
    min_tokens: int,
) -> np.ndarray:
    """Count, for each word, the distinct pages that share a long substring containing it.

    Each block in the token stream is prefixed with a slot marker, so that short blocks such as menu
    items combine into a long substring. Each page ends with a unique sentinel token, so that no
    match crosses a page boundary.
    """
    _, slots = np.unique(slots, return_inverse=True)
    page_ends = words.bounds[np.cumsum(n_blocks)]
    marker_positions = np.concatenate([page_ends, words.starts])
    markers = len(words.vocabulary) + np.concatenate(
        [np.arange(len(page_indices)), len(page_indices) + slots]
    )
    stream = np.insert(words.ids, marker_positions, markers)
    page_of_token = np.repeat(
        page_indices, np.diff(page_ends, prepend=0) + n_blocks + 1
    )
    return count_pages_sharing_substrings(stream, page_of_token, min_tokens)[
        stream < len(words.vocabulary)
    ]


def _hash_substrings(
    words: TokenizedTexts, slots: np.ndarray, n_blocks: np.ndarray, min_tokens: int
) -> pa.Array:
    """Return, per block, the hashes of all substrings of `min_tokens` tokens that overlap its words.

    The substring at index `i` ends `i` tokens after the block's first word. Its hash is null if it
    crosses a page boundary. Unlike suffix array ranks, hashes are comparable across partitions.
    """
    padding = min_tokens - 1
    stream = np.insert(
        words.vocabulary_hashes()[words.ids], words.starts, splitmix64(slots)
    )
    hashes_by_end = hash_ngrams(np.pad(stream, padding), min_tokens).view(np.int64)
    page_of_token = np.arange(len(n_blocks)).repeat(n_blocks).repeat(words.lengths + 1)
    page_of_token = np.pad(page_of_token, padding, constant_values=(-1, -2))

    counts = words.lengths + padding
    ends = concat_ranges(words.starts + np.arange(len(slots)) + 1, counts)
    hashes = pa.array(
        hashes_by_end[ends], mask=page_of_token[ends] != page_of_token[ends + padding]
    )
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)), hashes)
