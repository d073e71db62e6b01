"""Detect license notices in long texts.

A notice is a small fraction of a document, so documents are split into overlapping windows of roughly the notice's
size. MinHash LSH retrieves candidate templates for each window. Every passage in the window is then verified by its
exact shingle containment and by the phrases that distinguish the license from similar ones.
"""

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, sort_array

from clutchwork.llm.batches import PerWorker, map_texts
from clutchwork.llm.corpus import read_corpus, sanitize_text
from clutchwork.llm.license_templates import TEMPLATES, LicenseTemplate
from clutchwork.llm.ragged import (
    distinct,
    locate,
    minhash_signatures,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_bounded_slices,
    concat_ranges,
)
from clutchwork.llm.words import hash_shingles, hash_terms, to_utf8_bytes

SHINGLE_WORDS = 3
# Maximum length of a passage relative to its template, to allow for inserted words.
MAX_STRETCH_FACTOR = 1.25

_ROWS_PER_BAND = 2
_FILTER_BITS = 20
_SHINGLES_PER_BATCH = 50_000
_MATCHES_SCHEMA = (
    "array<struct<license: string, containment: double, start: long, end: long>>"
)
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("license", pa.string()),
            ("containment", pa.float64()),
            ("start", pa.int64()),
            ("end", pa.int64()),
        ]
    )
)

# Syntax of SPDX license expressions, such as `(GPL-2.0-only WITH Linux-syscall-note) OR MIT`.
_SPDX_TAG_TEMPLATE = LicenseTemplate("", "SPDX-License-Identifier")
_SPDX_SUFFIX_PATTERN = r"(?i:-only\b|-or-later\b|-with-[a-z]++-exception\b|\+)"
_SPDX_ID_PATTERN = rf"[A-Za-z0-9]++(?:(?!{_SPDX_SUFFIX_PATTERN})[.:-][A-Za-z0-9]++)*+"
_FIRST_OPERAND_PATTERN = re.compile(rf"""[ \t:="'(]++({_SPDX_ID_PATTERN})""")
_NEXT_OPERAND_PATTERN = re.compile(
    rf"{_SPDX_SUFFIX_PATTERN}?(?:[ \t]++(?:WITH|with)[ \t]++{_SPDX_ID_PATTERN})?[ \t)]++(?:AND|and|OR|or)[ \t(]++({_SPDX_ID_PATTERN})"
)


def required_lsh_bands(similarity: float, collision_probability: float) -> int:
    """Return the number of LSH bands needed for sets of Jaccard `similarity` to collide with the given probability."""
    if similarity >= 1:
        return 1
    return math.ceil(
        math.log(1 - collision_probability) / math.log(1 - similarity**_ROWS_PER_BAND)
    )


class _TemplateHit(NamedTuple):
    """A template match spanning shingle positions `first` to `last` of a text, inclusive.

    `fit` counts the shingles that belong to the template within one template length of `first`.
    """

    license: str
    shared: int
    containment: float
    fit: int
    first: int
    last: int


class _LicenseMatch(NamedTuple):
    """A license detected in a text, with its span in code points."""

    license: str
    containment: float
    start: int
    end: int


def _shingle_text(text: str) -> np.ndarray:
    return hash_shingles(hash_terms(pa.array([text])), SHINGLE_WORDS)[0]


class _ShingledTemplate:
    """A license template represented as a set of shingle hashes."""

    def __init__(self, template: LicenseTemplate, containment: float):
        hashes = _shingle_text(template.text)
        self.length = len(hashes)
        self.members = distinct(hashes)
        self.needed = math.ceil(containment * len(self.members) - 1e-9)
        self._license = template.license
        self._deciding = list(map(_shingle_text, template.deciding))

    def passages(self, window: np.ndarray, window_start: int) -> Iterator[_TemplateHit]:
        """Yield the match, if any, starting at each template shingle in `window`, offset by `window_start`."""
        shingle_ids = locate(self.members, window)
        max_length = math.floor(MAX_STRETCH_FACTOR * self.length)
        positions = np.flatnonzero(shingle_ids >= 0)
        if len(positions) < self.needed:
            return
        # To count distinct shingles, count each only for passages that start after its previous occurrence and reach it.
        order = np.argsort(shingle_ids[positions], kind="stable")
        indices = np.arange(len(positions))
        counted_from = np.searchsorted(positions, positions - max_length, "right")
        repeats = np.flatnonzero(np.diff(shingle_ids[positions[order]]) == 0)
        np.maximum.at(counted_from, order[repeats + 1], order[repeats] + 1)
        shared_counts = (
            np.cumsum(np.bincount(counted_from, minlength=len(positions))) - indices
        )
        fit = np.searchsorted(positions, positions + self.length) - indices
        # Past the template's length, only previously unseen shingles extend a passage.
        last_positions = positions[indices + fit - 1]
        np.maximum.at(last_positions, counted_from, positions)
        last_positions = np.maximum.accumulate(last_positions)
        is_match = shared_counts >= self.needed
        for phrase in self._deciding:
            candidates = np.flatnonzero(window == phrase[0])
            phrase_starts = [
                pos
                for pos in candidates
                if np.array_equal(window[pos : pos + len(phrase)], phrase)
            ]
            is_match &= (
                np.append(phrase_starts, len(window))[
                    np.searchsorted(phrase_starts, positions)
                ]
                + len(phrase)
                - 1
                <= last_positions
            )
        for count, *extent in np.stack(
            [
                shared_counts,
                fit,
                window_start + positions,
                window_start + last_positions,
            ],
            axis=1,
        )[is_match].tolist():
            yield _TemplateHit(self._license, count, count / len(self.members), *extent)


class _WindowIndex:
    """An LSH index over templates of similar length, with a sliding window sized for them."""

    def __init__(
        self, templates: Sequence[_ShingledTemplate], collision_probability: float
    ):
        self._patterns = templates
        lengths = np.array([template.length for template in templates])
        self._stride = math.ceil(lengths.max() / 2)
        self._width = math.floor(MAX_STRETCH_FACTOR * lengths.max()) + self._stride - 1
        # Size the band count for the worst case: a full window with only the minimum required overlap with a template.
        min_similarity = min(
            template.needed / (self._width + len(template.members) - template.needed)
            for template in templates
        )
        self._bands = required_lsh_bands(min_similarity, collision_probability)
        self._fewest_needed = min(template.needed for template in templates)

        all_hashes = np.concatenate([template.members for template in templates])
        keys = self._band_keys(
            all_hashes,
            lengths_to_offsets([len(template.members) for template in templates]),
        )
        self._keys, self._key_templates = np.sort(keys), np.argsort(keys) // self._bands
        self._maybe_known = np.zeros(1 << _FILTER_BITS, bool)
        self._maybe_known[all_hashes >> 64 - _FILTER_BITS] = True

    def hits(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, _TemplateHit]]:
        """Yield `(text index, hit)` for each verified match in a batch of shingled texts."""
        text_indices, starts, lengths = self._windows(hashes, offsets)
        for batch in iter_bounded_slices(lengths + self._bands, _SHINGLES_PER_BATCH):
            keys = self._band_keys(
                hashes[concat_ranges(starts[batch], lengths[batch])],
                lengths_to_offsets(lengths[batch]),
            )
            lo, hi = (
                np.searchsorted(self._keys, keys, side) for side in ("left", "right")
            )
            window_indices = batch.start + np.repeat(
                np.arange(len(keys)) // self._bands, hi - lo
            )
            candidate_pairs = distinct(
                window_indices << 32 | self._key_templates[concat_ranges(lo, hi - lo)]
            )
            for window_idx, template_idx in zip(*np.divmod(candidate_pairs, 1 << 32)):
                text_idx = int(text_indices[window_idx])
                start = starts[window_idx]
                template = self._patterns[template_idx]
                for hit in template.passages(
                    hashes[start : start + lengths[window_idx]],
                    start - offsets[text_idx],
                ):
                    # Leave passages that start past this stride to a later window, which contains them in full.
                    if offsets[text_idx] + hit.first < start + self._stride:
                        yield text_idx, hit

    def _windows(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's text index, start and length, pruning those with too few template shingles to match."""
        window_counts = -(-np.diff(offsets) // self._stride)
        text_indices = offsets_to_segment_ids(lengths_to_offsets(window_counts))
        starts = offsets[text_indices] + self._stride * concat_ranges(0, window_counts)
        ends = np.minimum(starts + self._width, offsets[text_indices + 1])
        cumulative_hits = lengths_to_offsets(
            self._maybe_known[(hashes >> 64 - _FILTER_BITS).view(np.int64)]
        )
        candidates = np.flatnonzero(
            cumulative_hits[ends] - cumulative_hits[starts] >= self._fewest_needed
        )
        return (
            text_indices[candidates],
            starts[candidates],
            ends[candidates] - starts[candidates],
        )

    def _band_keys(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        signatures = minhash_signatures(hashes, offsets, self._bands * _ROWS_PER_BAND)
        keys = mix64(np.arange(self._bands))
        for row in range(_ROWS_PER_BAND):
            keys = mix64(keys + signatures[:, row::_ROWS_PER_BAND])
        return keys.ravel()


class LicenseScanner:
    """Matches a fixed set of templates against batches of texts."""

    def __init__(
        self,
        templates: Sequence[tuple],
        containment: float,
        collision_probability: float,
    ):
        templates_by_size: dict[int, list[_ShingledTemplate]] = {}
        for template in (*templates, _SPDX_TAG_TEMPLATE):
            shingled = _ShingledTemplate(LicenseTemplate(*template), containment)
            templates_by_size.setdefault(shingled.length.bit_length(), []).append(
                shingled
            )
        self._indexes = [
            _WindowIndex(group, collision_probability)
            for group in templates_by_size.values()
        ]
        self._licenses = {license.lower(): license for license, *_ in templates}

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's matches in order of position, with spans in code points. Texts must be non-null."""
        words, (utf8_bytes, byte_offsets) = hash_terms(texts), to_utf8_bytes(texts)
        hashes, offsets = hash_shingles(words, SHINGLE_WORDS)
        hits_by_text: dict[int, set[_TemplateHit]] = {}
        for index in self._indexes:
            for text_idx, hit in index.hits(hashes, offsets):
                hits_by_text.setdefault(text_idx, set()).add(hit)

        matches = [[] for _ in range(len(texts))]
        for text_idx, hits in hits_by_text.items():
            code_points = lengths_to_offsets(
                utf8_bytes[byte_offsets[text_idx] : byte_offsets[text_idx + 1]] & 0xC0
                != 0x80
            )
            word_slice = slice(*words.offsets[text_idx : text_idx + 2])
            starts = code_points[words.starts[word_slice] - byte_offsets[text_idx]]
            ends = code_points[words.ends[word_slice] - byte_offsets[text_idx]][
                SHINGLE_WORDS - 1 :
            ]
            tag_hits = {
                hit for hit in hits if hit.license == _SPDX_TAG_TEMPLATE.license
            }
            best_hits = _select_non_overlapping_hits(hits - tag_hits)
            text_matches = [
                _LicenseMatch(
                    hit.license, hit.containment, starts[hit.first], ends[hit.last]
                )
                for hit in best_hits
            ]
            tag_spans = [(starts[tag.first], ends[tag.last]) for tag in tag_hits]
            matches[text_idx] = (
                self._with_expressions(texts[text_idx].as_py(), text_matches, tag_spans)
                if tag_hits
                else text_matches
            )
        return pa.array(matches, _MATCHES_ARROW_TYPE)

    def _with_expressions(
        self, text: str, matches: list[_LicenseMatch], tag_spans: list[tuple[int, int]]
    ) -> list[_LicenseMatch]:
        """Merge `matches` with the known licenses in each SPDX expression. The first operand's span includes the tag."""
        matches_by_start = {match.start: match for match in matches}
        for start, end in sorted(tag_spans):
            first_operand = _FIRST_OPERAND_PATTERN.match(text, end)
            existing_match = matches_by_start.get(start)
            end = existing_match.end if existing_match else end
            # A template can also match a prefix of a longer identifier, which refers to a different license.
            if first_operand and first_operand.end() > end:
                matches_by_start.pop(start, None)
                end = first_operand.end()
                if license := self._licenses.get(first_operand[1].lower()):
                    matches_by_start[start] = _LicenseMatch(license, 1.0, start, end)
            while operand := _NEXT_OPERAND_PATTERN.match(text, end):
                end = operand.end()
                if license := self._licenses.get(operand[1].lower()):
                    matches_by_start.setdefault(
                        operand.start(1), _LicenseMatch(license, 1.0, *operand.span(1))
                    )
        return [matches_by_start[start] for start in sorted(matches_by_start)]


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    containment: float = 0.8,
    collision_probability: float = 0.9999,
) -> DataFrame:
    """Return each row's `doc_id`, sorted distinct `licenses`, and `matches` with their containment and span.

    A passage matches if it contains at least the `containment` fraction of a template's three-word shingles and all of
    its `deciding` phrases, ignoring case and punctuation, and is at most 25% longer than the template. Even the weakest
    such passage is retrieved with `collision_probability`. Overlapping matches are resolved by most shared shingles,
    then highest containment, then license name. An SPDX tag yields every license in its expression that has a
    template. Identifiers are matched in full, so `MIT-CMU` is not reported as `MIT`.

    Null and empty texts have no matches, long texts are not truncated, and duplicate rows are scanned independently.
    Other columns are ignored.
    """
    texts = pa.array(
        [
            text
            for template in templates
            for text in (template.text, *template.deciding)
        ],
        pa.string(),
    )
    if (np.diff(hash_terms(texts).offsets) < SHINGLE_WORDS).any():
        raise ValueError(
            f"a template and each of its deciding phrases need at least {SHINGLE_WORDS} words"
        )
    scanner_args = list(map(tuple, templates)), containment, collision_probability
    scanner = PerWorker(
        docs.sparkSession, scanner_args, lambda args: LicenseScanner(*args)
    )
    matches = map_texts(
        lambda batch: scanner.get().scan(batch), sanitize_text(), _MATCHES_SCHEMA
    )
    matches_df = docs.select("doc_id", matches.alias("matches"))
    return matches_df.select(
        "doc_id",
        sort_array(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document mentions or quotes."""
    return find_licenses(read_corpus(spark, data_dir))


def _select_non_overlapping_hits(hits: set[_TemplateHit]) -> list[_TemplateHit]:
    selected, covered_positions = [], set()
    for hit in sorted(
        hits,
        key=lambda hit: (-hit.shared, -hit.containment, hit.license, -hit.fit, hit),
    ):
        if covered_positions.isdisjoint(positions := range(hit.first, hit.last + 1)):
            selected.append(hit)
            covered_positions.update(positions)
    return sorted(selected, key=lambda hit: hit.first)
