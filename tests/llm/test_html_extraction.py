"""Tests that extraction keeps article text and removes boilerplate. All pages are synthetic."""

import html
import random
import re
from collections import Counter
from html.parser import HTMLParser
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from clutchwork.llm import html_blocks, html_extraction
from clutchwork.llm.html_blocks import extract_text_blocks
from clutchwork.llm.html_extraction import (
    TemplateDetectionSettings,
    extract_main_text,
    main_texts,
)
from clutchwork.llm.html_regions import RegionRole
from clutchwork.llm.packed import compress_texts, decompress_texts
from clutchwork.llm.suffix_array import build_suffix_array
from tests.llm.support import sort_rows, generate_words, collect_sorted_tuples
from tests.support import get_physical_plan

PROMO_TEXT = (
    "Enjoyed this story? Support our independent writers with a small monthly gift."
)
ARTICLE_TEXT = " ".join(generate_words(random.Random(0), 300))


def make_pages(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return pages_df.withColumns(
        {name: lit("extra") for name in ("host", "text", "shard", "shards", "content")}
    )


def make_unlabelled_page(article):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    return (
        "<div>The Daily Plover</div><div>Home</div><div>World news</div><div>Sport and weather</div>"
        f"<div>{article} {PROMO_TEXT}</div><div>Write to us</div><div>Printed on the coast since 1901</div>"
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_matches_naive_sort(tokens):
    assert build_suffix_array(np.array(tokens, np.uint64)).tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i:]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text()))
def test_text_compression_round_trip(texts):
    assert decompress_texts(compress_texts(texts)).to_pylist() == texts


FRAGMENTS = [
    *(
        tag_format.format(tag)
        for tag in "p P a b br li nav article script title".split()
        for tag_format in ("<{}>", "</{}>")
    ),
    *(
        "<div",
        "<a",
        "</div",
        ' class="ad"',
        " class='menu x'",
        ' class="&#97;d"',
        ' id=""',
        " hidden",
        " role=main",
    ),
    *(
        ' title="a>b"',
        """ title=" class='ad'\"""",
        ">",
        "/>",
        "<",
        '"',
        "'",
        " ",
        "\n",
        "word",
        "&amp;",
        "<!--",
        "-->",
    ),
]


@settings(deadline=None, database=None, max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_tag_parsing_matches_stdlib_parser(page):
    with pytest.MonkeyPatch.context() as patch:
        for method_name in ("parse_starttag", "parse_endtag", "updatepos"):
            patch.setattr(
                html_blocks._BlockParser, method_name, getattr(HTMLParser, method_name)
            )
        expected = extract_text_blocks(page)
    assert extract_text_blocks(page) == expected


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<title>T</title><script>a='</p>'</script><p>un<b>bro</b>ken", "unbroken"),
        ("this &amp;&#x20;\n so<br>on<p>next", "this & so on next"),
        (
            "<nav>menu</nav>stray<article><header><h1>Head</h1></header>body<footer>by</footer></article>",
            "Head body",
        ),
        (
            "<article>a<div class='ad-slot'>buy</div>b<form>send</form><ol id=userComments><li>hi</ol>c",
            "a b c",
        ),
        (
            "<form><div class='has-sidebar'><main>a<aside><article>teaser</article></aside></main></div></form>",
            "a",
        ),
        (
            "<ul><li class=ad>buy<li>first<ul><li>inner</ul></ul><p class=notice>psst<p>last",
            "first inner last",
        ),
        (
            "<div><a href=x>Older story</a></div><p>Read <a href=y>this</a> when you can",
            "Read this when you can",
        ),
        (
            "a<!-- no --><![odd[ no ]]><span hidden>no</span><i style='display: none'>no</i>b</div> 1 < 2",
            "ab 1 < 2",
        ),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_markup(page, text):
    assert (
        " ".join(
            block.text
            for block in extract_text_blocks(page)
            if block.role != RegionRole.FURNITURE
        )
        == text
    )


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content-sidebar-wrap'><article>{}</article><div class=sidebar>Links</div></div>",
        "<form id='aspnetForm'><nav>Home</nav><article>{}</article></form>",
        "<article class='post comments-open'>{}</article>",
        "<article class='post sponsored'>{}</article>",
        "<article><section id='social-history'>{}</section></article>",
        "<main>{}</main><div><article>Teaser</article></div>",
        "<article>{}<article><p>I disagree with all of this.</article></article>",
        "<article>{}</article><div id=comments><article>"
        + "What a long comment. " * 200
        + "</article></div>",
        "<article>{}<ul id=related-reading><li><a href=a>One more</a><li><a href=b>And another</a></ul></article>",
        "<div class='related-reading'><article>More</article></div><article>{}</article>",
        "<main><nav>Home</nav></main><article>{}</article>",
    ],
    ids=lambda page: page[:60],
)
@pytest.mark.parametrize("story", ["story", ARTICLE_TEXT], ids=["short", "long"])
def test_keeps_labelled_article_despite_misleading_markup(page, story):
    test_markup(page.format(story), story)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<form id='aspnetForm'><div class=menu>Home</div><p>{}</form>", "{}"),
        ("<div id='sidebar-wrapper'><p>{}</div><footer>Imprint</footer>", "{}"),
        ("<nav><a href=/>Home</a><h1>Head</h1><p>{}", "Head {}"),
        ("<div>{}</div><div class=sidebar><article>Teaser</article></div>", "{}"),
        ("<main>Loading</main><article>{}</article>", "{}"),
        ("<article><h1>Head</h1>By me<article>{}</article></article>", "Head By me {}"),
        (
            "<article>{}<section id='related-work'><h2>Past</h2>Little.</section>End</article>",
            "{} Past Little. End",
        ),
        (
            "<article>Start<div class='cookie-recipe'>{}</div><p class=share-this>Tell a friend</article>",
            "Start {}",
        ),
        (
            "<article></article><form>Search</form><div class=comment>{0}</div><footer>{0}</footer>",
            "",
        ),
    ],
    ids=lambda value: value[:40],
)
def test_text_density_overrides_misleading_markup(page, text):
    test_markup(page.format(ARTICLE_TEXT), text.format(ARTICLE_TEXT))


def test_near_duplicate_articles_are_not_removed_as_boilerplate(crowded_spark):
    cases = []
    for host, (tag, num_versions) in enumerate(
        [("main", 2), ("article", 5), ("div", 40)] * 10
    ):
        story = " ".join(generate_words(random.Random(host), 300))
        cases += [
            (host, f"<{tag}><p>{story}<p>Viewed {n} times", f"{story} Viewed {n} times")
            for n in range(num_versions)
        ]
    stories = [
        *(f"{n} {ARTICLE_TEXT} end{n}" for n in range(30)),
        *(f"story{n}" for n in range(9)),
    ]
    cases += [("mixed", make_unlabelled_page(story), story) for story in stories]
    rows = [(n, f"//host-{host}/{n}", page) for n, (host, page, _) in enumerate(cases)]
    texts_df = extract_main_text(
        make_pages(crowded_spark, rows), TemplateDetectionSettings(shard_bytes=9000)
    )
    assert collect_sorted_tuples(texts_df, "page_id", "text") == sort_rows(
        (n, text) for n, (_, _, text) in enumerate(cases)
    )


def reference_cleaned_texts(host_pages):
    """Yield the cleaned text of each (is_labelled, word blocks) page of a host, using brute-force 8-gram counts."""
    page_tokens = [
        [token for block in blocks for token in ("<p>", *block)]
        for _, blocks in host_pages
    ]
    page_ngrams = [
        [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
        for tokens in page_tokens
    ]
    doc_freq = Counter(ngram for ngrams in page_ngrams for ngram in set(ngrams))
    for (is_labelled, _), tokens, ngrams in zip(host_pages, page_tokens, page_ngrams):
        min_doc_freq = (
            max(5, 0.6 * len(host_pages))
            if is_labelled
            else min(8, max(2, 0.4 * len(host_pages)))
        )
        covered = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if doc_freq[ngram] >= min_doc_freq
            for offset in range(8)
        }
        boundaries, words = {
            len(tokens),
            *(i for i, token in enumerate(tokens) if token == "<p>"),
        }, []
        for is_repeated, positions in groupby(
            range(len(tokens)), (covered - boundaries).__contains__
        ):
            positions = list(positions)
            if not (
                is_repeated
                and (
                    len(positions) >= 8
                    or {positions[0] - 1, positions[-1] + 1} <= boundaries
                )
            ):
                words += [tokens[i] for i in positions if i not in boundaries]
        yield " ".join(words)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 100_000, 2000])
def test_boilerplate_removal_matches_brute_force_reference(spark, shard_bytes):
    rng, rows, expected = random.Random(4), [], []
    for host, num_pages, num_unlabelled in [
        ("tiny", 3, 3),
        ("plain", 40, 40),
        ("half", 40, 20),
        ("tidy", 200, 2),
        ("all", 30, 0),
    ]:
        shared_blocks = [
            (generate_words(rng, rng.randrange(3, 14)), prob)
            for prob in (0.04, 0.1, 0.2, 0.3, 0.55, 0.65, 0.9, 1)
        ]
        host_pages = []
        for page_index in range(num_pages):
            blocks = [
                words + generate_words(rng, rng.choice([0, 0, 5]))
                for words, prob in shared_blocks
                if rng.random() < prob
            ]
            host_pages.append(
                (page_index >= num_unlabelled, [generate_words(rng, 50), *blocks])
            )
        for (is_labelled, blocks), text in zip(
            host_pages, reference_cleaned_texts(host_pages)
        ):
            expected.append((len(rows), text))
            rows.append(
                (
                    len(rows),
                    f"//{host}/",
                    "<article>" * is_labelled
                    + "".join(f"<p>{' '.join(b)}" for b in blocks),
                )
            )
    texts_df = extract_main_text(
        make_pages(spark, rows), TemplateDetectionSettings(shard_bytes=shard_bytes)
    )
    assert collect_sorted_tuples(texts_df, "page_id", "text") == sort_rows(expected)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 6000])
def test_detects_template_from_repeated_text_without_semantic_markup(
    crowded_spark, shard_bytes
):
    rng = random.Random(1)
    quote = " ".join(generate_words(rng, 60))
    articles = [
        " ".join(["The", *generate_words(rng, 30), *[quote] * (n % 10 == 0), f"end{n}"])
        for n in range(60)
    ]
    rows = [
        (n, f"https://News.example.org:443/{n}", make_unlabelled_page(text))
        for n, text in enumerate(articles)
    ]
    rows += [
        (
            100 + n,
            f"http://news.example.org/?copy={n}",
            make_unlabelled_page(articles[1]),
        )
        for n in range(90)
    ]
    rows += [
        (200, "http://news.example.org", make_unlabelled_page("")),
        (201, "http://other.example.org", f"<p>{PROMO_TEXT}"),
    ]
    expected = [
        *enumerate(articles),
        *((100 + n, articles[1]) for n in range(90)),
        (200, ""),
        (201, PROMO_TEXT),
    ]
    texts_df = extract_main_text(
        make_pages(crowded_spark, rows),
        TemplateDetectionSettings(shard_bytes=shard_bytes),
    )
    assert collect_sorted_tuples(texts_df, "page_id", "text") == sort_rows(expected)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 3000, 100])
def test_duplicates_and_shard_size_do_not_affect_extracted_text(
    crowded_spark, shard_bytes
):
    error_text = " ".join(generate_words(random.Random(3), 40))
    cases = [
        ("plain", make_unlabelled_page(f"story{n}"), f"story{n}")
        for n in [*range(10), 0, 0, 0]
    ]
    cases += [
        ("marked", f"<article><p>story{n}<p>{PROMO_TEXT}</article>", f"story{n}")
        for n in [*range(10), 0, 0, 0]
    ]
    cases += [
        ("plain", f"<p>{error_text}", error_text),
        ("marked", f"<article>{error_text}</article>", error_text),
    ] * 40
    cases += [
        ("pair", make_unlabelled_page(f"story{n}"), f"story{n}") for n in range(2)
    ]
    rows = [(n, f"//{host}/{n}", page) for n, (host, page, _) in enumerate(cases)]
    texts_df = extract_main_text(
        make_pages(crowded_spark, rows),
        TemplateDetectionSettings(shard_bytes=shard_bytes),
    )
    assert collect_sorted_tuples(texts_df, "page_id", "text") == sort_rows(
        (n, text) for n, (_, _, text) in enumerate(cases)
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 500])
def test_removes_multiple_templates_and_rotating_ads_from_one_host(spark, shard_bytes):
    def make_block(name):
        return " ".join(f"{name}-{i}" for i in range(12))

    def make_page(n):
        names = (f"menu{n % 3}", f"story{n}", f"advert{n % 15}", f"footer{n % 3}")
        return "".join(f"<div>{make_block(name)}</div>" for name in names)

    rows = [(n, f"//news/{n}", make_page(n)) for n in range(120)]
    rows += [
        (120, "//news/quoted", f"<article><div>{make_block('advert0')}</div></article>")
    ]
    expected = [
        *((n, make_block(f"story{n}")) for n in range(120)),
        (120, make_block("advert0")),
    ]
    texts_df = extract_main_text(
        make_pages(spark, rows), TemplateDetectionSettings(shard_bytes=shard_bytes)
    )
    assert collect_sorted_tuples(texts_df, "page_id", "text") == sort_rows(expected)


def test_unique_ngrams_are_not_shuffled_for_counting(spark, monkeypatch):
    ngram_count = spark.sparkContext.accumulator(0)
    original_template = html_extraction._template
    rng = random.Random(9)

    def template_spy(group, detection_settings):
        ngram_count.add(sum(map(len, group["runs"].to_pylist())) // 8)
        return original_template(group, detection_settings)

    monkeypatch.setattr(html_extraction, "_template", template_spy)
    stories = [
        " ".join(f"w{rng.randrange(10**6)}" for _ in range(200)) for _ in range(300)
    ]
    rows = [
        (page_id, f"http://news.example/{page_id}", make_unlabelled_page(story))
        for page_id, story in enumerate(stories)
    ]
    texts_df = extract_main_text(
        make_pages(spark, rows), TemplateDetectionSettings(shard_bytes=100_000)
    )
    assert collect_sorted_tuples(texts_df, "page_id", "text") == sort_rows(
        enumerate(stories)
    )
    assert 0 < ngram_count.value < 0.02 * 200 * len(stories)


def test_labelled_articles_use_higher_repetition_threshold(spark):
    def make_host_rows(host, num_pages, first_id):
        return [
            (
                first_id + n,
                f"//{host}/{n}",
                f"<article><p>story{n}<p>{PROMO_TEXT}</article>",
            )
            for n in range(num_pages)
        ]

    text_by_id = dict(
        collect_sorted_tuples(
            extract_main_text(
                make_pages(
                    spark, make_host_rows("few", 4, 0) + make_host_rows("many", 5, 10)
                )
            ),
            "page_id",
            "text",
        )
    )
    assert (text_by_id[0], text_by_id[10]) == (f"story0 {PROMO_TEXT}", "story0")


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(random.Random(2), 100_000))
    expected = [
        (1, "http://a/1", ""),
        (2, "http://a/2", ""),
        (3, "http://a/3", long_text),
        (3, "http://a/3", long_text),
    ]
    expected += [
        (None, "http://a/4", "é\x00😀"),
        (5, None, f"{PROMO_TEXT} five"),
        (6, "", f"{PROMO_TEXT} six"),
    ]
    rows = [
        (page_id, url, None if page_id == 1 else f"<p>{text}")
        for page_id, url, text in expected
    ]
    assert collect_sorted_tuples(
        extract_main_text(make_pages(spark, rows)), "page_id", "url", "text"
    ) == sort_rows(expected)


def test_extracts_sample_articles_and_parses_html_once(spark, larger_sample_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL).group(1)
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    texts_df = main_texts(spark, larger_sample_dir)
    actual_by_id = {row.page_id: row[1:] for row in texts_df.collect()}
    for page in pq.read_table(f"{larger_sample_dir}/pages.parquet").to_pylist():
        assert actual_by_id[page["page_id"]] == (
            page["url"],
            extract_article_text(page["html"]),
            len(extract_article_text(page["html"])),
        )
    assert (
        get_physical_plan(texts_df).split("== Initial Plan")[0].count("ArrowEvalPython")
        == 1
    )


def test_empty_table(spark):
    assert extract_main_text(make_pages(spark, [])).collect() == []
