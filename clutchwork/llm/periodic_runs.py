"""Detect and collapse periodic runs of words, such as those produced by broken scrapers and looping generators.

Each text is compressed to a Re-Pair grammar. Every run is fully contained in some lowest rule and crosses the boundary
between that rule's two symbols. The runs crossing each boundary are therefore computed once per rule, shifted to every
occurrence of the rule, and then merged into maximal runs. The algorithm needs no shuffle and no hashing.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, get

from clutchwork.llm.batches import map_texts, to_struct_array
from clutchwork.llm.corpus import sanitize_text
from clutchwork.llm.ragged import (
    to_list_array,
    interval_mask,
    factorize,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_bounded_slices,
    concat_ranges,
    run_start_mask,
    segment_sum,
)
from clutchwork.llm.re_pair import build_re_pair_grammar
from clutchwork.llm.words import tokenize_words

_PERIODS_PER_BATCH = 1 << 18
_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


@dataclass(frozen=True)
class PeriodicRunSettings:
    """Detection thresholds: a run must span at least `min_words` words and `min_repeats` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("a run needs at least 2 repeats")


class Runs(NamedTuple):
    """Half-open intervals of word positions with their smallest periods."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray

    def take(self, indexer: np.ndarray) -> "Runs":
        """Select runs by index array or boolean mask."""
        return Runs(*(column[indexer] for column in self))


def find_periodic_runs(
    docs: DataFrame, settings: PeriodicRunSettings = PeriodicRunSettings()
) -> DataFrame:
    """Return each row's `doc_id`, its `runs` sorted by start and period, and its `collapsed` text.

    Words are split on ASCII whitespace and indexed from 0. A run is a span of `length` words from `start` that repeats
    with smallest period `period` and cannot be extended in either direction. Runs may overlap or be nested. The
    collapsed text drops every word after the first period of any run and joins the rest with single spaces.

    A null or empty text has no runs and collapses to an empty string. Duplicate rows and null ids each produce an
    output row, and other columns are ignored. Texts are never split, so a text of n words needs O(n log n) memory.
    """
    result = map_texts(
        lambda texts: _detect_and_collapse_runs(texts, settings),
        sanitize_text(),
        _RESULT_SCHEMA,
    )
    return docs.select("doc_id", result.alias("found")).select("doc_id", "found.*")


def longest_run(runs: Column) -> Column:
    """Return the longest of a document's `runs`, taking the first on ties, or null if there are none."""
    return get(
        runs, array_position(runs["length"], array_max(runs["length"])).cast("int") - 1
    )


def find_maximal_runs(
    words: np.ndarray, offsets: np.ndarray, settings: PeriodicRunSettings
) -> Runs:
    """Find the maximal runs in the concatenated word ids of a batch of texts, sorted by start and period."""
    # Give each text disjoint word ids so that its grammar is independent of the other texts in the batch.
    words, _ = factorize(offsets_to_segment_ids(offsets) << 32 | words)
    grammar = build_re_pair_grammar(words, offsets)
    rule_ids, positions = grammar.derivation(
        max(settings.min_words, settings.min_repeats)
    )
    distinct_rules, first_occurrence, rule_index = np.unique(
        rule_ids, return_index=True, return_inverse=True
    )
    starts = positions[first_occurrence]
    boundaries = starts + grammar.lengths[grammar.left[distinct_rules]]
    ends = boundaries + grammar.lengths[grammar.right[distinct_rules]]
    run_rule_index, crossing_runs = _find_crossing_runs(
        words, starts, boundaries, ends, settings
    )

    runs_per_rule = np.bincount(run_rule_index, minlength=len(starts))
    copies = crossing_runs.take(
        concat_ranges(
            lengths_to_offsets(runs_per_rule)[rule_index], runs_per_rule[rule_index]
        )
    )
    shifts = np.repeat(positions - starts[rule_index], runs_per_rule[rule_index])
    return _merge_runs(
        Runs(copies.starts + shifts, copies.ends + shifts, copies.periods)
    )


class _LongestCommonExtensionIndex:
    """Answers longest common extension queries using exact ids for blocks of 1, 2, 4, ... words (Karp et al., 1972)."""

    def __init__(self, words: np.ndarray):
        self._names: list[np.ndarray] = []
        positions = np.arange(len(words))
        block_ids = words
        while (is_repeated := np.bincount(block_ids)[block_ids] > 1).any():
            positions = positions[is_repeated]
            width = 1 << len(self._names)
            level_ids = ~np.arange(len(words) + 1, dtype=np.int32)
            level_ids[positions] = block_ids[is_repeated]
            self._names.append(level_ids)
            block_ids, _ = factorize(
                block_ids[is_repeated] << 32
                | level_ids[positions + width].view(np.uint32)
            )

    def reach(
        self,
        positions: np.ndarray,
        periods: np.ndarray,
        limits: np.ndarray,
        backward: bool,
    ) -> np.ndarray:
        """Count the consecutive words from (or before) each position that recur one period later, up to `limits`."""
        lengths = np.zeros(len(positions), np.int64)
        for level, block_ids in reversed(list(enumerate(self._names))):
            active = np.flatnonzero(lengths + (1 << level) <= limits)
            block_starts = (
                positions[active] - lengths[active] - (1 << level)
                if backward
                else positions[active] + lengths[active]
            )
            lengths[
                active[
                    block_ids[block_starts] == block_ids[block_starts + periods[active]]
                ]
            ] += (1 << level)
        return lengths


def _find_crossing_runs(
    words: np.ndarray,
    starts: np.ndarray,
    boundaries: np.ndarray,
    ends: np.ndarray,
    settings: PeriodicRunSettings,
) -> tuple[np.ndarray, Runs]:
    """Find the runs within each rule that cross its boundary, and return them with their ascending rule indices."""
    lce_index = _LongestCommonExtensionIndex(words)
    max_periods = (ends - starts) // settings.min_repeats
    results = [(starts[:0],) * 4]
    # If a run crosses the boundary, the word at the boundary recurs one period later or one period earlier.
    for direction, max_distances in (
        (1, ends - boundaries - 1),
        (-1, boundaries - starts),
    ):
        period_counts = np.minimum(max_periods, max_distances)
        for batch in iter_bounded_slices(period_counts, _PERIODS_PER_BATCH):
            period = concat_ranges(1, period_counts[batch])
            anchor = np.repeat(boundaries[batch], period_counts[batch])
            matches = np.flatnonzero(
                words[anchor] == words[anchor + direction * period]
            )
            rule = batch.start + np.searchsorted(
                np.cumsum(period_counts[batch]), matches, "right"
            )
            period, position = (
                period[matches],
                anchor[matches] + min(direction, 0) * period[matches],
            )
            start = position - lce_index.reach(
                position, period, position - starts[rule], backward=True
            )
            end = (
                position
                + period
                + lce_index.reach(
                    position, period, ends[rule] - position - period, backward=False
                )
            )
            is_run = (start < boundaries[rule]) & (
                end - start
                >= np.maximum(settings.min_words, settings.min_repeats * period)
            )
            results.append((rule[is_run], start[is_run], end[is_run], period[is_run]))
    rule, start, end, period = map(np.concatenate, zip(*results))
    # Multiples of a period yield the same span, so deduplicate and keep the smallest period.
    order = np.lexsort((period, end, start, rule))
    unique_indices = order[run_start_mask(rule[order], start[order], end[order])]
    return rule[unique_indices], Runs(start, end, period).take(unique_indices)


def _merge_runs(runs: Runs) -> Runs:
    """Keep only maximal runs. A run truncated at the ends of one rule is found in full in a higher rule."""
    runs = runs.take(np.lexsort((-runs.ends, runs.starts, runs.periods)))
    running_max_end = np.maximum.accumulate(runs.periods << 32 | runs.ends)
    maximal_runs = runs.take(run_start_mask(running_max_end))
    return maximal_runs.take(np.lexsort((maximal_runs.periods, maximal_runs.starts)))


def _detect_and_collapse_runs(
    texts: pa.Array, settings: PeriodicRunSettings
) -> pa.Array:
    words, offsets, *_ = tokenize_words(texts)
    starts, ends, periods = find_maximal_runs(factorize(words)[0], offsets, settings)
    text_run_offsets = np.searchsorted(starts, offsets)
    runs = to_struct_array(
        start=starts - offsets[offsets_to_segment_ids(text_run_offsets)],
        length=ends - starts,
        period=periods,
    )
    keep_mask = ~interval_mask(starts + periods, ends, len(words))
    remaining_words = to_list_array(
        words.filter(keep_mask).cast(pa.string()),
        lengths_to_offsets(segment_sum(keep_mask, offsets)),
    )
    return to_struct_array(
        runs=to_list_array(runs, text_run_offsets),
        collapsed=pc.binary_join(remaining_words, " "),
    )
