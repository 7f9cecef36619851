"""Tests for main-text extraction. All pages are synthetic."""

import html
import re
from pathlib import Path

import pytest

from rowcast.frames import create_local_dataframe
from rowcast.llm.kernels.markup import parse_blocks
from rowcast.llm.main_text import extract_main_text
from rowcast.llm.queries.pages import page_texts
from rowcast.llm.queries.tables import PAGES
from rowcast.operators import lookups
from tests.llm.support import TextGenerator, add_conflicting_columns
from tests.support.tables import executed_plans, collect_sorted_tuples


def run_extraction(spark, pages, host=lambda page_id: "site.test", **options):
    rows = [
        (page_id, f"http://{host(page_id)}/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    result = extract_main_text(
        create_local_dataframe(spark, rows, PAGES.schema), **options
    )
    return [text for _, text in collect_sorted_tuples(result.select("page_id", "text"))]


def to_html_paragraphs(lines):
    return "".join(f"<p>{line}</p>" for line in lines)


@pytest.mark.parametrize("part_bytes", [2**22, 60_000])
def test_detects_boilerplate_by_frequency_without_semantic_markup(
    spark, monkeypatch, part_bytes
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    generator = TextGenerator()
    menu = generator.text(6)
    legal_notice = generator.text(20)
    quotation = generator.text(25)
    adverts = [generator.text(12) for _ in range(3)]
    articles = [
        [generator.text(30) for _ in range(1 + page_id % 3)] for page_id in range(200)
    ]
    articles = [
        [*lines, quotation] if page_id % 4 == 0 else lines
        for page_id, lines in enumerate(articles)
    ]
    articles += articles[:10]
    pages = [
        f'<div class="a">{menu}</div><div class="b">{adverts[page_id % 3]}</div>'
        f'<div class="c">{to_html_paragraphs(lines)}</div><div class="d">{legal_notice} {page_id}</div>'
        for page_id, lines in enumerate(articles)
    ]
    assert run_extraction(spark, pages, part_bytes=part_bytes) == list(
        map("\n".join, articles)
    )


def test_drops_comments_and_keeps_title_and_lists_without_article_tag(spark):
    generator = TextGenerator()
    articles = [
        [generator.text(n) for n in (4, 3 + 20 * page_id, 3, 5, 9)]
        for page_id in range(12)
    ]
    pages = [
        f"<div><h1>{title}</h1></div><div class=a><p>{first}<h2>{heading}</h2><ul><li>{item}</ul>"
        f"<p>{last}</div><div class=b><h3>Replies</h3><div><p>{generator.text(40)}</div></div>"
        for title, first, heading, item, last in articles
    ]
    assert run_extraction(spark, pages) == list(map("\n".join, articles))


def test_removes_notice_only_on_host_that_repeats_it(spark):
    generator = TextGenerator()
    notice = generator.text(15)
    lines = [generator.text(40) for _ in range(13)]
    pages = [
        f"<article>{to_html_paragraphs([line, notice])}</article>" for line in lines
    ]
    actual = run_extraction(spark, pages, host=lambda page_id: f"{page_id // 12}.test")
    assert actual == [*lines[:12], f"{lines[12]}\n{notice}"]


@pytest.mark.parametrize("part_pages", [2_000, 400, 50])
def test_counts_rare_notices_per_host_regardless_of_partition_size(spark, part_pages):
    generator = TextGenerator()
    notice = generator.text(15)
    rarer_notice = generator.text(15)
    lines = [generator.text(30) for _ in range(1_600)]
    extras = [f"<div class=x>{notice}</div>"] * 8 + [
        f"<div class=y>{rarer_notice}</div>"
    ] * 7
    extras += [""] * (len(lines) - len(extras))
    pages = [
        f"<article><p>{line}</p>{extra}</article>" for line, extra in zip(lines, extras)
    ]
    expected = [
        f"{line}\n{rarer_notice}" if rarer_notice in extra else line
        for line, extra in zip(lines, extras)
    ]
    # Duplicate pages count once, even across partitions, so seven pages stay below the threshold.
    assert (
        run_extraction(spark, pages + pages[:15], part_pages=part_pages)
        == expected + expected[:15]
    )


def test_does_not_shuffle_pages_or_leak_catalog_tables(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    generator = TextGenerator()
    tables_before = spark.catalog.listTables()
    notice = generator.text(15)
    lines = [generator.text(40) for _ in range(12)]
    pages = [
        f"<article>{to_html_paragraphs([line, notice])}</article>" for line in lines
    ]
    with executed_plans(spark) as plans:
        actual = run_extraction(
            spark, pages + pages[:1], lambda page_id: page_id // 12, part_pages=2
        )
    assert actual == [*lines, f"{lines[0]}\n{notice}"]
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    assert shuffle_inputs and not any(
        re.search(r"\bblocks#", columns) for columns in shuffle_inputs
    )
    assert spark.catalog.listTables() == tables_before


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("n_pages", [2, 20])
def test_keeps_article_when_host_has_only_near_duplicate_pages(spark, tag, n_pages):
    generator = TextGenerator()
    lines = [generator.text(60) for _ in range(3)]
    articles = [
        [*lines[:2], generator.edited(lines[2], page_id % 2)]
        for page_id in range(n_pages)
    ]
    pages = [f"<{tag}>{to_html_paragraphs(article)}</{tag}>" for article in articles]
    assert run_extraction(spark, pages) == list(map("\n".join, articles))


def test_removes_boilerplate_from_single_page_using_markup(spark):
    page = """<!DOCTYPE html><html><head><title>No</title><style>p {}</style></head>
        <body class="sidebar"><header>No</header><div id="cookie-bar">No</div><nav>No</nav>
        <div class="has-sidebar"><article class="tag-social">
        <header><h1>A &amp; B</h1><p>No</header>
        <p>One  <b>bo</b>ld\n\tword&#33;<span class="ad">No</span> More<br>Two
        <script>"</p>"</script>
        <ul><li>1 < 2<li>&lt;i&gt; <a title="a>b" href=x/>link</a></ul><!-- <p>No -->
        <div class="ad-slot"><p>No</div><p hidden>No<form>No<button>No</button></form>
        <section class="comments"><article><p>No</p></article></section>Three</article>
        <aside>No</aside><div>No</div></div><footer>No</footer>"""
    plain_page = '<div><a href="/">Home</a> <a href="/a">About</a></div><p>Just <a>one</a> sentence.'
    assert run_extraction(spark, [page, plain_page], host=str) == [
        "A & B\nOne bold word! More\nTwo\n1 < 2\n<i> link\nThree",
        "Just one sentence.",
    ]


@pytest.mark.parametrize(
    "broken", ["<div>", "</div>", "<a b='", "<!--", "<script>", "<", "<b x="]
)
def test_handles_long_runs_of_malformed_markup(broken):
    assert parse_blocks("<p>kept</p>" + broken * 50_000)[0].text == "kept"


def test_returns_text_for_every_edge_case_row(spark):
    long_text = TextGenerator().text(300_000)
    rows = [
        (None, None, None),
        (1, "no host", ""),
        (2, None, "bare"),
        (2, None, "bare"),
    ]
    rows += [
        (3, "http://a.test/", f"<p>{long_text}"),
        (4, "http://b.test/", "<nav>menu</nav>"),
    ]
    rows += [(5, "http://c.test/", "<div>outside</div><article></article>")]
    rows += [(6, "http://d.test/", f"<p>*** &#xD800; &#{'9' * 5_000};")]
    pages_df = add_conflicting_columns(
        create_local_dataframe(spark, rows, PAGES.schema)
    )
    expected = ["", "", "bare", "bare", long_text, "", "", "*** \ufffd \ufffd"]
    actual = collect_sorted_tuples(
        extract_main_text(pages_df).select("page_id", "url", "text")
    )
    assert actual == [(*row[:2], text) for row, text in zip(rows, expected)]
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def article_of(page):
    article = re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = [
        " ".join(html.unescape(part).split()) for part in re.split(r"<[^>]*>", article)
    ]
    return "\n".join(filter(None, blocks))


def test_query_extracts_articles_from_sample_pages(spark, corpus_dir):
    result = page_texts(spark, corpus_dir).join(
        PAGES.read(spark, corpus_dir), "page_id", "full"
    )
    for page in result.collect():
        assert (page.text, page.n_chars) == (article_of(page.html), len(page.text))


def test_extracts_articles_from_largest_sample_host_without_semantic_markup(
    spark, corpus_dir
):
    sample = PAGES.read(spark, str(Path(corpus_dir).with_name("sf0.1"))).toPandas()
    hosts = sample.url.str.split("/").str[2]
    pages = sample.html[hosts == hosts.mode()[0]]
    masked = pages.str.replace('class="ad"', 'class="x"')
    for tag, class_name in {"nav": "u", "article": "v", "footer": "w"}.items():
        masked = masked.str.replace(f"<{tag}>", f"<div class={class_name}>")
        masked = masked.str.replace(f"</{tag}>", "</div>")
    assert (pages.map(article_of) == run_extraction(spark, masked)).mean() > 0.9
