"""Substring deduplication: removes spans that appear in an earlier document, by seed-and-extend.

1. Winnow (Schleimer, Wilkerson and Aiken, SIGMOD 2003). For each window of `min_words` words,
   select the n-gram of `anchor_words` words with the lowest hash as its anchor. The choice depends
   only on the window, so documents that share a window share its anchor and no duplicate is missed.
2. Seed. Join documents on their anchors. For anchors found in multiple documents only, fetch the
   context: the words of the windows that selected the anchor. Deduplicate identical contexts.
3. Extend. Compare each context with earlier ones word by word, outwards from the anchor.
4. Chain. Merge matches of at least `min_words` words into maximal spans and remove them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starmart.llm.batches import (
    TokenizedTexts,
    hash_ngrams,
    find_run_starts,
    splitmix64,
    iter_text_slices,
    rebatch_by_key,
)
from starmart.llm.rows import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    nest_rows,
    deduplicate_by_key,
    text_or_empty,
    unnest_rows,
    split_words,
)
from starmart.operators.keys import aggregate_by_key, union_all
from starmart.runtime.scratch import replace_materialized, materialize, release

# `variant` distinguishes different texts that share a `doc_id`.
_TEXT_KEY = ["doc_id", "variant"]
_CONTEXT_KEY = ["anchor", "context_hash"]

_ANCHOR_SCHEMA = (
    "anchor long, doc_id long, variant int, start int, n_words short, lead short"
)
_MATCH_SCHEMA = "anchor long, context_hash long, first int, last int, source_id long"


def remove_duplicate_spans(
    docs: DataFrame,
    min_words: int = 13,
    anchor_words: int = 5,
    hot_key_threshold: int = 1024,
) -> DataFrame:
    """Remove spans of at least `min_words` words from `text` that occur under a smaller `doc_id`.

    Returns every row of `docs`, adding or replacing the `n_removed` and `repeats` columns (see
    `find_duplicate_spans`). Spans are matched against the original input, not the deduplicated
    output. Remaining words keep their trailing whitespace. Text without duplicate spans, including
    null, empty or short text, is returned unchanged. Long texts are never truncated. Rows with the
    same id are not deduplicated against each other, and rows with a null id are neither modified
    nor used as a match source.
    """
    duplicate_spans = find_duplicate_spans(
        docs, min_words, anchor_words, hot_key_threshold
    )
    docs_with_spans = nest_rows(docs, *_text_key_columns()).join(
        duplicate_spans, _TEXT_KEY, "left"
    )
    spans = coalesce(
        "repeats", array().cast(duplicate_spans.schema["repeats"].dataType)
    )
    text = col("row.text")
    return unnest_rows(
        docs_with_spans,
        text=when(col("repeats").isNull(), text).otherwise(
            _remove_spans(text, col("repeats"))
        ),
        n_removed=aggregate(
            spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        ),
        repeats=spans,
    )


def find_duplicate_spans(
    docs: DataFrame,
    min_words: int = 13,
    anchor_words: int = 5,
    hot_key_threshold: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `variant` (a text hash) and `repeats` for each text with duplicate spans.

    `repeats` lists the maximal duplicate spans in order. `start` (inclusive) and `end` (exclusive)
    are zero-based word offsets, and `source_id` is the earliest document containing part of the
    span. `anchor_words` and `hot_key_threshold` affect only performance: an anchor with more than
    `hot_key_threshold` occurrences is extended across the cluster rather than in a single task.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("an anchor needs at least one word, and at most min_words")
    texts = docs.select(*_text_key_columns(), text_or_empty().alias("text")).filter(
        "doc_id IS NOT NULL"
    )
    seeds = _seeds(texts, min_words, anchor_words, hot_key_threshold)
    grouped_seeds = seeds.groupBy("anchor", "context", "n_words", "lead", "crowded")
    contexts = materialize(
        grouped_seeds.agg(F.min("doc_id").alias("doc_id")), compression="zstd"
    )
    hashed_contexts = contexts.withColumn("context_hash", xxhash64("context"))
    matches = replace_materialized(
        contexts, _find_context_matches(hashed_contexts, min_words)
    )

    doc_matches = seeds.join(matches, _CONTEXT_KEY).filter("source_id < doc_id")
    bounds = {"start": expr("start + first"), "end": expr("start + last + 1")}
    duplicate_spans = materialize(
        _merge_overlapping_matches(doc_matches.withColumns(bounds))
    )
    release(seeds, matches)
    return duplicate_spans


def _text_key_columns() -> list[Column]:
    return [col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("variant")]


def _seeds(
    texts: DataFrame, min_words: int, anchor_words: int, hot_key_threshold: int
) -> DataFrame:
    """Return every occurrence of an anchor shared by multiple documents, with its context."""
    winnow = partial(_winnow, min_words=min_words, anchor_words=anchor_words)
    anchors = materialize(texts.mapInArrow(winnow, _ANCHOR_SCHEMA))
    shared_anchors = materialize(
        anchors.groupBy("anchor")
        .agg(
            (count("*") > hot_key_threshold).alias("crowded"),
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        )
        .filter("shared")
        .drop("shared")
    )
    occurrences = replace_materialized(
        anchors, anchors.join(shared_anchors, "anchor").distinct()
    )
    release(shared_anchors)

    words = deduplicate_by_key(texts, *_TEXT_KEY).select(
        *_TEXT_KEY, split_words().alias("words")
    )
    # Force a sort-merge join: in a hash join, Spark would re-split the text for every anchor.
    seeds = materialize(
        words.join(occurrences.hint("merge"), _TEXT_KEY)
        .withColumn(
            "context", array_join(F.slice("words", col("start") + 1, "n_words"), " ")
        )
        .withColumn("context_hash", xxhash64("context"))
        .drop("words"),
        compression="zstd",
    )
    release(occurrences)
    return seeds


def _winnow(
    batches: Iterable[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor with its context's `start` and `n_words`, and its offset in it (`lead`)."""
    for batch in (
        input_batch[row_slice]
        for input_batch in batches
        for row_slice in iter_text_slices(input_batch["text"])
    ):
        words = TokenizedTexts.of(batch["text"])
        window_starts = words.window_starts(min_words)
        if not len(window_starts):
            continue
        ngram_hashes = hash_ngrams(words.vocabulary_hashes()[words.ids], anchor_words)
        min_hash_offsets = sliding_window_view(
            ngram_hashes, min_words - anchor_words + 1
        ).argmin(axis=1)
        window_anchors = window_starts + min_hash_offsets[window_starts]

        run_starts = find_run_starts(window_anchors)
        anchor_positions = window_anchors[run_starts]
        context_starts = window_starts[run_starts]
        n_windows = np.diff(run_starts, append=len(window_anchors))
        rows = words.text_at(context_starts)
        yield pa.record_batch(
            {
                "anchor": ngram_hashes[anchor_positions].view(np.int64),
                "doc_id": batch["doc_id"].take(rows),
                "variant": batch["variant"].take(rows),
                "start": (context_starts - words.starts[rows]).astype(np.int32),
                "n_words": pa.array(n_windows + min_words - 1, pa.int16()),
                "lead": pa.array(anchor_positions - context_starts, pa.int16()),
            }
        )


def _find_context_matches(contexts: DataFrame, min_words: int) -> DataFrame:
    """Return each context's matching spans (`first` to `last`) and their earliest document."""
    full_matches = contexts.select(
        *_CONTEXT_KEY,
        lit(0).alias("first"),
        (col("n_words") - 1).alias("last"),
        col("doc_id").alias("source_id"),
    )
    extended_matches = (
        contexts.filter("NOT crowded")
        .select(*_CONTEXT_KEY, "context", "lead", "doc_id")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id")
        .mapInArrow(partial(_extend_matches, min_words=min_words), _MATCH_SCHEMA)
    )
    return union_all(
        [
            full_matches,
            extended_matches,
            _match_hot_anchors(contexts.filter("crowded"), min_words),
        ]
    )


def _extend_matches(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Extend matches between pairs of contexts left and right from their shared anchor."""
    for batch in rebatch_by_key(batches, "anchor"):
        group_sizes = np.diff(
            find_run_starts(batch["anchor"].to_numpy()), append=len(batch)
        )
        batch = batch.filter(np.repeat(group_sizes > 1, group_sizes))
        if not len(batch):
            continue
        words = TokenizedTexts.of(batch["context"])
        prefix_lengths = batch["lead"].to_numpy().astype(np.int64)
        anchor_positions = words.starts + prefix_lengths
        suffix_lengths = words.lengths - prefix_lengths
        later, earlier = _find_candidate_pairs(
            words, batch["doc_id"].to_numpy(), min_words
        )

        later_pos = anchor_positions[later]
        earlier_pos = anchor_positions[earlier]
        n_left = _count_matching_words(
            words.ids,
            later_pos - 1,
            earlier_pos - 1,
            -1,
            np.minimum(prefix_lengths[later], prefix_lengths[earlier]),
        )
        n_right = _count_matching_words(
            words.ids,
            later_pos,
            earlier_pos,
            1,
            np.minimum(suffix_lengths[later], suffix_lengths[earlier]),
        )
        yield pa.record_batch(
            {
                "anchor": batch["anchor"].take(later),
                "context_hash": batch["context_hash"].take(later),
                "first": (prefix_lengths[later] - n_left).astype(np.int32),
                "last": (prefix_lengths[later] + n_right - 1).astype(np.int32),
                "source_id": batch["doc_id"].take(earlier),
            }
        ).filter(n_left + n_right >= min_words)


def _find_candidate_pairs(
    words: TokenizedTexts, doc_ids: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (later, earlier) context index pairs that are candidates for extension.

    Each window needs only one candidate: the earliest context containing the same window hash.
    The number of pairs is therefore linear in the number of contexts rather than quadratic.
    """
    window_starts = words.window_starts(min_words)
    hashes = hash_ngrams(splitmix64(words.ids), min_words)[window_starts]
    _, first_seen, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    later = words.text_at(window_starts)
    earlier = later[first_seen[inverse]]
    encoded_pairs = (later * len(doc_ids) + earlier)[doc_ids[earlier] < doc_ids[later]]
    return np.divmod(np.unique(encoded_pairs), len(doc_ids))


def _count_matching_words(
    word_ids: np.ndarray,
    positions_a: np.ndarray,
    positions_b: np.ndarray,
    step: int,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching words from each pair of positions, up to `max_lengths`."""
    counts = np.zeros(len(positions_a), np.int64)
    active = np.flatnonzero(max_lengths > 0)
    while len(active):
        offsets = step * counts[active]
        active = active[
            word_ids[positions_a[active] + offsets]
            == word_ids[positions_b[active] + offsets]
        ]
        counts[active] += 1
        active = active[counts[active] < max_lengths[active]]
    return counts


def _match_hot_anchors(contexts: DataFrame, min_words: int) -> DataFrame:
    """Expand each hot anchor to the full windows around it, and match those windows by hash.

    Adding the window hash to the key reduces skew by spreading the anchor's contexts across the
    cluster. Contexts that still share a key all match, so partial aggregation finds the earliest.
    """
    windows = (
        contexts.withColumn("words", split("context", " "))
        .withColumn("first", explode(sequence(lit(0), col("n_words") - min_words)))
        .withColumn("window", xxhash64(F.slice("words", col("first") + 1, min_words)))
    )
    earliest_sources = aggregate_by_key(
        windows, ["anchor", "window"], F.min("doc_id").alias("source_id")
    )
    last = (col("first") + min_words - 1).alias("last")
    matches = windows.join(earliest_sources, ["anchor", "window"]).filter(
        "source_id < doc_id"
    )
    return matches.select(*_CONTEXT_KEY, "first", last, "source_id")


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping matches per text. The text length bounds the match count."""
    window_spec = Window.partitionBy(*_TEXT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(coalesce(col("start") > prev_max_end, lit(True)), col("start"))
    return (
        matches.select(
            *_TEXT_KEY, "start", "end", "source_id", span_start.alias("opened")
        )
        .withColumn("opened", F.max("opened").over(window_spec))
        .groupBy(*_TEXT_KEY, col("opened").alias("start"))
        .agg(F.max("end").alias("end"), F.min("source_id").alias("source_id"))
        .groupBy(*_TEXT_KEY)
        .agg(
            sort_array(collect_list(struct("start", "end", "source_id"))).alias(
                "repeats"
            )
        )
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the text with the words in `spans` removed."""
    gap_starts = array_prepend(spans["end"], 0)

    def concat_remaining_words(words: Column) -> Column:
        gap_ends = array_append(spans["start"], size(words))
        gaps = zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.slice(words, start + 1, end - start),
        )
        return array_join(flatten(gaps), "")

    # Pass the words as a lambda argument so the text is split once rather than once per gap.
    words_with_whitespace = regexp_extract_all(
        text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    return transform(array(words_with_whitespace), concat_remaining_words)[0]
