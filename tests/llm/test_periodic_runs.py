"""Tests that grammar-based run detection matches a brute-force search over all periods and positions."""

import random
from collections import Counter
from itertools import groupby, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from clutchwork.llm.periodic_runs import (
    PeriodicRunSettings,
    find_periodic_runs,
    longest_run,
    find_maximal_runs,
)
from clutchwork.llm.ragged import lengths_to_offsets
from clutchwork.llm.re_pair import build_re_pair_grammar
from tests.llm.support import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    split_words,
)


def reference_runs(words, settings=PeriodicRunSettings()):
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    smallest_periods = {}
    for period in range(1, len(words) // settings.min_repeats + 1):
        starts, ends = (
            np.flatnonzero(np.diff(ids[period:] == ids[:-period], prepend=0, append=0))
            .reshape(-1, 2)
            .T
        )
        is_long_enough = ends - starts + period >= max(
            settings.min_words, settings.min_repeats * period
        )
        for start, end in zip(
            starts[is_long_enough].tolist(), ends[is_long_enough].tolist()
        ):
            smallest_periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in smallest_periods.items()),
        key=lambda run: run[::2],
    )


def reference_collapsed_text(words, runs):
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def detect_runs(texts, settings=PeriodicRunSettings()):
    offsets = lengths_to_offsets([len(text) for text in texts])
    runs_by_text = [[] for _ in texts]
    for start, end, period in zip(
        *find_maximal_runs(
            np.array([word for text in texts for word in text]), offsets, settings
        )
    ):
        text_index = np.searchsorted(offsets, start, "right") - 1
        runs_by_text[text_index].append(
            (start - offsets[text_index], end - start, period)
        )
    return runs_by_text


def make_nested_repeats(rng, depth=3):
    if not depth:
        return [rng.randrange(4) for _ in range(rng.randrange(1, 4))]
    unit = [
        word
        for _ in range(rng.randrange(1, 3))
        for word in make_nested_repeats(rng, depth - 1)
    ]
    return (unit * 7)[: rng.randrange(len(unit), 7 * len(unit))]


def make_adversarial_texts():
    rng, fibonacci = random.Random(1), [[0], [0, 1]]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = [i.bit_count() % 2 for i in range(4096)]
    increasing_runs = [
        word for run_length in range(60) for word in [0] * run_length + [1]
    ]
    noise = [
        [rng.randrange(alphabet_size) for _ in range(1500)]
        for alphabet_size in (2, 3, 10)
    ]
    return [
        fibonacci[-1],
        thue_morse,
        increasing_runs,
        [7] * 3001,
        [],
        *noise,
        *(make_nested_repeats(rng) for _ in range(80)),
    ]


@pytest.mark.parametrize(
    "rules",
    [PeriodicRunSettings(), PeriodicRunSettings(2, 2), PeriodicRunSettings(11, 3)],
)
def test_adversarial_texts_match_reference(rules):
    texts = make_adversarial_texts()
    assert detect_runs(texts, rules) == [reference_runs(text, rules) for text in texts]


@pytest.mark.parametrize("rules", [PeriodicRunSettings(), PeriodicRunSettings(2, 2)])
def test_all_short_binary_texts_match_reference(rules):
    texts = [
        list(text) for length in range(11) for text in product((0, 1), repeat=length)
    ]
    assert detect_runs(texts, rules) == [reference_runs(text, rules) for text in texts]


def test_grammar_is_consistent_with_sequential_re_pair():
    def count_pairs(symbols):
        counts = Counter(
            pair for pair in zip(symbols, symbols[1:]) if pair[0] != pair[1]
        )
        for symbol, group in groupby(symbols):
            counts[symbol, symbol] += len(list(group)) // 2
        return counts

    for text in (text[:400] for text in make_adversarial_texts()[:30] if text):
        grammar = build_re_pair_grammar(np.array(text), np.array([0, len(text)]))
        pairs = zip(map(chr, grammar.left[: grammar.repeated]), map(chr, grammar.right))
        unused_rules, symbols = {
            pair: chr(symbol_id)
            for symbol_id, pair in enumerate(pairs, grammar.terminals)
        }, "".join(map(chr, text))
        while (max_count := max((counts := count_pairs(symbols)).values())) > 1:
            pair = next(pair for pair in unused_rules if counts[pair] == max_count)
            symbols = symbols.replace("".join(pair), unused_rules.pop(pair))
        assert not unused_rules
        assert grammar.lengths[grammar.roots].tolist() == [len(text)]


def test_long_repetition_yields_small_grammar_and_single_run():
    text = [9, *[1, 2, 3, 2, 5] * 100_000, 1, 9]
    assert (
        len(build_re_pair_grammar(np.array(text), np.array([0, len(text)])).left) < 50
    )
    assert detect_runs([text]) == [[(1, 500_001, 5)]]


def test_documents_and_edge_case_rows_match_reference(spark):
    rng = random.Random(2)
    texts = (
        "".join(
            f"wörd{word}" + rng.choice(" \t\n") for word in make_nested_repeats(rng)
        )
        for _ in range(40)
    )
    rows = [
        *enumerate(texts),
        (50, "ha Ha ha ha ha ha"),
        (None, "x " * 6),
        *make_edge_case_rows(),
    ]
    expected = []
    for doc_id, text in rows:
        runs = reference_runs(words := split_words(text))
        expected.append(
            (
                doc_id,
                runs,
                reference_collapsed_text(words, runs),
                max(runs, key=lambda run: run[1], default=None),
            )
        )
    result = (
        find_periodic_runs(make_documents(spark, rows))
        .withColumn("longest", longest_run(col("runs")))
        .collect()
    )
    actual = [
        (doc_id, list(map(tuple, runs)), text, longest and tuple(longest))
        for doc_id, runs, text, longest in result
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_handles_empty_table_and_null_text_and_rejects_invalid_settings(spark):
    assert find_periodic_runs(make_documents(spark, [])).collect() == []
    assert find_periodic_runs(make_documents(spark, [(1, None)])).collect() == [
        (1, [], "")
    ]
    with pytest.raises(ValueError, match="at least 2 repeats"):
        PeriodicRunSettings(min_repeats=1)
