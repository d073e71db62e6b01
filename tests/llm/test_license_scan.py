"""Tests that license notices are detected at any offset and distinguished from similar licenses."""

import random
import re
import textwrap
from importlib.resources import files

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clutchwork.llm.license_scan import (
    LicenseScanner,
    required_lsh_bands,
    find_licenses,
    license_report,
)
from clutchwork.llm.license_templates import (
    TEMPLATES,
    LicenseTemplate,
    load_license_templates,
)
from tests.llm.support import (
    make_documents,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    collect_sorted_tuples,
)


def scan(texts, templates=TEMPLATES):
    return LicenseScanner(templates, 0.8, 0.9999).scan(pa.array(texts)).to_pylist()


def test_lsh_band_count_is_minimal_for_target_recall():
    bands = required_lsh_bands(0.3, 0.9999)
    assert (1 - 0.3**2) ** bands <= 0.0001 < (1 - 0.3**2) ** (bands - 1)


def test_detects_every_template_at_any_offset():
    rng = random.Random(1)
    cases = [
        (template, rng.randrange(200)) for template in TEMPLATES for _ in range(10)
    ]
    texts = [
        " ".join(
            [
                *generate_words(rng, offset),
                template.text.upper(),
                *generate_words(rng, offset % 7),
            ]
        )
        for template, offset in cases
    ]
    for (template, _), matches in zip(cases, scan(texts)):
        assert [(match["license"], match["containment"]) for match in matches] == [
            (template.license, 1.0)
        ]


def test_containment_is_exact_and_threshold_is_inclusive():
    rng = random.Random(2)
    words = [f"clause{n}" for n in range(52)]
    texts = [
        " ".join([*generate_words(rng, n), *words[:length], *generate_words(rng, 99)])
        for length in (42, 41)
        for n in range(200)
    ]
    containments = [
        [match["containment"] for match in matches]
        for matches in scan(texts, [("own", " ".join(words))])
    ]
    assert containments == [[0.8]] * 200 + [[]] * 200


GPL_PHRASE = "General Public License as published by the Free Software Foundation"


@pytest.mark.parametrize(
    ("notice", "licenses"),
    [
        (
            f"under the terms of the GNU Lesser {GPL_PHRASE}; either version 2 of the License",
            ["LGPL-2.0"],
        ),
        (
            f"under the terms of the GNU Library {GPL_PHRASE}; either version 2 of the License",
            ["LGPL-2.0"],
        ),
        (
            f"under the terms of the GNU Lesser {GPL_PHRASE}; either version 2.1, or later",
            ["LGPL-2.1"],
        ),
        (
            f"under the terms of the GNU Affero {GPL_PHRASE}, either version 3 of the License",
            ["AGPL-3.0"],
        ),
        (
            f"under the terms of the GNU {GPL_PHRASE}; version 2 of the License",
            ["GPL-2.0"],
        ),
        (f"under the terms of the GNU {GPL_PHRASE}, version 3.", ["GPL-3.0"]),
        (
            f"under the terms of the GNU {GPL_PHRASE}; either version 7 of the License",
            [],
        ),
        ("the GNU Lesser General Public License, version unknown", []),
        ("// SPDX-License-Identifier: MIT", ["MIT"]),
        ("# SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1"]),
        ("// SPDX-License-Identifier: MIT OR Apache-2.0.", ["MIT", "Apache-2.0"]),
        (
            "SPDX-License-Identifier: ((GPL-2.0+ WITH Linux-syscall-note) OR BSD-3-Clause)",
            ["GPL-2.0", "BSD-3-Clause"],
        ),
        (
            "SPDX-License-Identifier: ISC AND (lgpl-2.1-or-later OR LicenseRef-Own OR MIT)",
            ["ISC", "LGPL-2.1", "MIT"],
        ),
        (
            "SPDX-License-Identifier: GPL-3.0-only or CC-BY-4.0",
            ["GPL-3.0", "CC-BY-4.0"],
        ),
        ("SPDX-License-Identifier: MIT\nor Zlib, the library", ["MIT"]),
        ("SPDX-License-Identifier: LicenseRef-Own OR MIT", ["MIT"]),
        (
            "SPDX-License-Identifier: (CDDL-1.0 OR GPL-2.0-only) AND Zlib",
            ["GPL-2.0", "Zlib"],
        ),
        ("SPDX-License-Identifier: MIT-CMU", []),
        ("SPDX-License-Identifier: BSD-3-Clause-Clear OR ISC", ["ISC"]),
        ("SPDX-LICENSE-IDENTIFIER: GPL-2.0-ONLY", ["GPL-2.0"]),
        (
            "SPDX-License-Identifier: GPL-2.0-with-classpath-exception OR MIT-0",
            ["GPL-2.0", "MIT-0"],
        ),
        ("Each file has an SPDX-License-Identifier", []),
        ("under the MIT License and Zlib is bundled", ["MIT"]),
        ("Licensed under Apache License 2.0", ["Apache-2.0"]),
        (
            "<a href='https://creativecommons.org/licenses/by-sa/4.0/'>",
            ["CC-BY-SA-4.0"],
        ),
    ],
)
def test_detects_common_notices_and_distinguishes_similar_licenses(notice, licenses):
    assert [match["license"] for match in scan([notice])[0]] == licenses


def test_edited_full_texts_match_only_their_own_license():
    rng = random.Random(5)
    templates = load_license_templates(files("clutchwork.llm") / "licenses")
    texts = [
        " ".join(
            apply_random_edits(rng, template.text.split(), len(template.text) // 400)
        )
        for template in templates
    ]
    for template, (match,) in zip(templates, scan(texts), strict=True):
        assert match["license"] == template.license and 0.9 < match["containment"] < 1


def reference_matches(text, templates):
    def shingles(passage):
        words = re.findall("[a-z0-9]+", passage.lower())
        return [f"<{' '.join(words[i : i + 3])}>" for i in range(len(words) - 2)]

    words = list(re.finditer("[a-z0-9]+", text.lower()))
    text_shingles = shingles(text)
    candidates = []
    for template in templates:
        template_shingles, length = set(shingles(template.text)), len(
            shingles(template.text)
        )
        starts = [
            i for i, shingle in enumerate(text_shingles) if shingle in template_shingles
        ]
        for start in (
            starts
            if 5 * len(template_shingles & set(text_shingles))
            >= 4 * len(template_shingles)
            else []
        ):
            window = text_shingles[start : start + length * 5 // 4]
            if 5 * len(shared := template_shingles.intersection(window)) >= 4 * len(
                template_shingles
            ):
                first_positions = {
                    shingle: i for i, shingle in reversed(list(enumerate(window)))
                }
                match_positions = [
                    i
                    for i, shingle in enumerate(window[:length])
                    if shingle in template_shingles
                ]
                span = max(*map(first_positions.get, shared), *match_positions)
                if all(
                    "".join(shingles(phrase)) in "".join(window[: span + 1])
                    for phrase in template.deciding
                ):
                    containment = len(shared) / len(template_shingles)
                    candidates.append(
                        (
                            -len(shared),
                            -containment,
                            template.license,
                            -len(match_positions),
                            start,
                            span,
                        )
                    )
    selected = []
    for _, neg_containment, license, _, start, span in sorted(candidates):
        if all(
            start > other_end or start + span < other_start
            for other_start, other_end, *_ in selected
        ):
            selected.append((start, start + span, license, -neg_containment))
    return [
        (*fields, words[start].start(), words[end + 2].end())
        for start, end, *fields in sorted(selected)
    ]


def test_matches_brute_force_reference():
    rng, texts = random.Random(6), []
    long_templates = [
        template for template in TEMPLATES if 100 < len(template.text) < 13_000
    ]
    for _ in range(25):
        words = []
        for template in [
            *rng.sample(long_templates, 2),
            *rng.sample(TEMPLATES[-300:], 3),
        ]:
            original = template.text.split()
            words += generate_words(rng, rng.randrange(30)) + apply_random_edits(
                rng, original, rng.randrange(len(original) // 7 + 2)
            )
        texts.append(
            textwrap.fill(
                " ".join(words), rng.randrange(60, 90), subsequent_indent=" * "
            )
        )
    actual = [[tuple(match.values()) for match in matches] for matches in scan(texts)]
    assert actual == [reference_matches(text, TEMPLATES) for text in texts]
    assert sum(match[1] < 1 for matches in actual for match in matches) > 10


def test_scattered_phrases_do_not_match():
    filler = " ".join(generate_words(random.Random(3), 50))
    assert scan(
        [
            f"GNU General Public {filler} General Public License {filler} Public License version 3"
        ]
    ) == [[]]


def test_spans_use_code_point_offsets():
    text = "😀 é © “All\nrights reserved”. Parts under CC BY-NC 4.0."
    matched_texts = [
        text[match["start"] : match["end"]] for match in scan(["", text])[1]
    ]
    assert matched_texts == ["All\nrights reserved", "CC BY-NC 4.0"]


def test_each_license_in_spdx_expression_has_its_own_span():
    text = "😀 SPDX-License-Identifier: MIT OR GPL-2.0-only"
    assert [text[match["start"] : match["end"]] for match in scan([text])[0]] == [
        text[2:30],
        "GPL-2.0",
    ]


def test_spdx_tags_resolve_against_custom_templates():
    templates = [("Own-1.0", "free for all who count plovers")]
    matches = scan(
        ["é SPDX-License-Identifier: own-1.0", "SPDX-License-Identifier: MIT"],
        templates,
    )
    assert matches == [
        [{"license": "Own-1.0", "containment": 1.0, "start": 2, "end": 34}],
        [],
    ]


def test_edge_case_rows(spark):
    trailing_notice_row = (
        1,
        " ".join(generate_words(random.Random(4), 300_000))
        + " Released under the MIT License",
    )
    result_df = find_licenses(
        make_documents(
            spark, [trailing_notice_row, trailing_notice_row, *make_edge_case_rows()]
        )
    )
    assert collect_sorted_tuples(result_df, "doc_id", "licenses") == sort_rows(
        [(1, ["MIT"])] * 2 + [(row[0], []) for row in make_edge_case_rows()]
    )


def test_detects_licenses_in_sample_data(spark, larger_sample_dir):
    notices = {
        "Apache-2.0": "apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "gnu general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }
    licenses_by_id = dict(
        collect_sorted_tuples(
            license_report(spark, larger_sample_dir), "doc_id", "licenses"
        )
    )
    for doc in pq.read_table(f"{larger_sample_dir}/documents.parquet").to_pylist():
        assert licenses_by_id[doc["doc_id"]] == [
            name for name, notice in notices.items() if notice in doc["text"].lower()
        ]
    assert any(licenses_by_id.values())


def test_handles_empty_table_and_rejects_short_template(spark):
    assert find_licenses(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 3 words"):
        find_licenses(
            make_documents(spark, []), [LicenseTemplate("MIT", "MIT License")]
        )
