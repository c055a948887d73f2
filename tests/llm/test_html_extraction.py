"""Test main text extraction on synthetic pages with known article content."""

import html
import math
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterlake.llm import queries
from meterlake.llm.html_extraction import (
    composite_density,
    extract_main_text,
    main_text,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, table, with_clashing_columns

PARAGRAPHS = [generate_text(i, 40) for i in range(4)]
STORY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
EXPECTED = "\n".join(PARAGRAPHS)
LINK_LIST_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(i, 3)}</a>' for i in range(12))
    + "</ul>"
)


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("</?(?:p|h1|br)>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.html_main_text(spark, sample_dir), expected)


def test_finds_article_by_density_without_semantic_markup():
    teasers = "".join(
        f'<div><a href="/t">{generate_text(i, 6)}</a> <span>2 min</span></div>'
        for i in range(8)
    )
    columns = f"<div><div>{STORY}</div><div>{teasers}</div></div>"
    page = f"<div>{LINK_LIST_HTML}</div><div>Buy now and save</div>{columns}<div>© Us</div>"
    assert main_text(page) == EXPECTED


def test_split_article_keeps_document_order():
    first, second = (
        "".join(f"<p>{text}</p>" for text in half)
        for half in (PARAGRAPHS[:2], PARAGRAPHS[2:])
    )
    assert (
        main_text(
            f"{LINK_LIST_HTML}<div>{first}</div><div>{LINK_LIST_HTML}</div><div>{second}</div>"
        )
        == EXPECTED
    )


def make_uneven_sections(tag):
    """Return HTML and expected text for a lead, a 5-paragraph section, a heading, a short line and a 2-paragraph section."""
    lead, *texts = (generate_text(("part", i), 40) for i in range(8))
    first, second = (
        "".join(f"<p>{text}</p>" for text in section)
        for section in (texts[:5], texts[5:])
    )
    markup = f"<p>{lead}</p><{tag}>{first}</{tag}><h2>Later</h2><p>Not so.</p><{tag}>{second}</{tag}>"
    return markup, "\n".join([lead, *texts[:5], "Later", "Not so.", *texts[5:]])


@pytest.mark.parametrize("part", ["section", "div"])
@pytest.mark.parametrize(
    "layout",
    [
        "<main><h1>News</h1>{}</main><div><p>{}</p></div>",
        '<div role="main"><h2>News</h2><div>{}</div></div><div><p>{}</p></div>',
        "<div><h1>News</h1>{}</div><div><p>{}</p></div>",
        "<div><div><h1>News</h1></div><div><div>{}</div></div></div><div><p>{}</p></div>",
        "<div><h2>News</h2>{}</div><div><p>{}</p></div>",
        "<h1>News</h1>{}<footer>{}</footer>",
    ],
    ids=[
        "main",
        "role",
        "box with the headline",
        "headline further out",
        "no top heading",
        "body",
    ],
)
def test_keeps_entire_article_with_uneven_sections(layout, part):
    markup, text = make_uneven_sections(part)
    assert (
        main_text(LINK_LIST_HTML + layout.format(markup, generate_text("imprint", 20)))
        == f"News\n{text}"
    )


@pytest.mark.parametrize("part", ["section", "div"])
def test_keeps_short_section_after_headline_section(part):
    page = f"{LINK_LIST_HTML}<{part}><h1>News</h1>{STORY * 3}</{part}><{part}>{STORY}</{part}><div>© Us</div>"
    assert main_text(page) == "\n".join(["News", *[EXPECTED] * 4])


def test_article_container_keeps_bare_text_and_drops_boilerplate_and_teasers():
    markup, text = make_uneven_sections("section")
    teasers = "".join(
        f'<div><a href="/t">{generate_text(i, 6)}</a> <span>2 min</span></div>'
        for i in range(8)
    )
    page = f"{LINK_LIST_HTML}<main><h1>News</h1>By us{markup}<aside>{STORY}</aside><div>{teasers}</div><ul><li>End</ul></main>"
    assert main_text(page) == f"News\nBy us\n{text}\nEnd"


@pytest.mark.parametrize("wrapper", ["", "<div>"])
def test_keeps_headline_with_lead_but_drops_site_name(wrapper):
    lead = generate_text("lead", 20)
    rest = f"{LINK_LIST_HTML}<div>Buy now and save</div><div><div>{STORY}</div></div><div>© Us</div>"
    assert (
        main_text(f"{wrapper}<div><h1>News</h1><p>{lead}</p></div>{rest}")
        == f"News\n{lead}\n{EXPECTED}"
    )
    assert main_text(f"{wrapper}<div><h1>Site</h1></div>{rest}") == EXPECTED


@pytest.mark.parametrize(
    "furniture",
    [
        f'<section id="readerComments">{STORY * 3}</section>',
        f'<div itemprop="comment">{STORY * 3}</div>',
        f"<aside>{STORY * 2}</aside>",
        '<div class="cookie-notice">We use cookies.</div>',
        '<div role="navigation">Home</div>',
        "<form><label>Mail</label><input><button>Send</button></form>",
        '<script>document.write("<p>x</p>")</script><style>p {}</style><!-- <p>note</p> -->',
        '<p hidden>secret</p><p style="display: none">secret</p>',
        "<footer>Share this</footer>",
    ],
    ids=lambda markup: markup[:20],
)
def test_removes_boilerplate_inside_and_outside_article(furniture):
    page = f'{LINK_LIST_HTML}<div class="has-sidebar"><article>{STORY}{furniture}</article>{furniture}</div>'
    assert main_text(page) == EXPECTED


@pytest.mark.parametrize("wrapper", ["div", "form", 'div class="sidebar-left"'])
def test_keeps_adjacent_headline_regardless_of_page_wrapper(wrapper):
    post = f'<div><div class="post-header"><h1>News</h1></div><div>{STORY}</div></div>'
    assert (
        main_text(
            f"<{wrapper}><header><h1>Site</h1></header>{LINK_LIST_HTML}{post}<footer>Us"
        )
        == f"News\n{EXPECTED}"
    )


@pytest.mark.parametrize("unit", ["main", "article"])
@pytest.mark.parametrize(
    "wrappers",
    [
        '<div class="header-fixed">',
        '<div id="page" class="nav-open">',
        '<form><div class="sidebar-left">',
    ],
)
def test_ignores_boilerplate_classes_on_page_wrappers(wrappers, unit):
    page = f"{wrappers}<nav>{LINK_LIST_HTML}</nav><{unit}><h1>News</h1>{STORY}</{unit}><footer>Us</footer>"
    assert main_text(page) == f"News\n{EXPECTED}"


@pytest.mark.parametrize(
    "box", ['section class="comments"', 'div class="related"', "aside"]
)
def test_comment_or_teaser_with_headline_is_not_main_content(box):
    page = f"<article><h1>News</h1>{STORY}</article><{box}><article><h1>Other</h1>{STORY * 2}</article>"
    assert main_text(page) == f"News\n{EXPECTED}"


@pytest.mark.parametrize(
    "part, text",
    [
        ('<h2 id="social-media">Social media</h2>', "Social media"),
        (
            '<pre><code>x = 1 <span class="comment"># one</span></code></pre>',
            "x = 1 # one",
        ),
        ('<table><tr class="header"><th>Year<tr><td>2025</table>', "Year\n2025"),
    ],
    ids=["heading anchor", "highlighted code", "table head"],
)
def test_keeps_content_with_boilerplate_like_id_or_class(part, text):
    assert (
        main_text(f"{LINK_LIST_HTML}<div>{STORY}{part}</div>") == f"{EXPECTED}\n{text}"
    )


def test_removes_unmarked_low_density_comments_and_notices():
    comments = "".join(
        f'<div><a href="/u">reader</a><p>{generate_text(i, 15)}</p></div>'
        for i in range(6)
    )
    notice = f'<div>{generate_text("cookies", 25)} <a href="/ok">OK</a></div>'
    cells = f"<td>{LINK_LIST_HTML}</td><td><div>{STORY}</div><div><h3>Opinions</h3>{comments}</div></td>"
    assert (
        main_text(
            f"{notice}<table><tr>{cells}</tr></table><div><p>{generate_text('imprint', 20)}</p></div>"
        )
        == EXPECTED
    )


@pytest.mark.parametrize(
    "comment",
    [
        '<div><a href="/u">reader</a><p>{}</p></div>',
        "<li><img><b>A reader</b> wrote: {}</li>",
        "<article><div>reader, <time>at noon</time></div><div>{}</div></article>",
    ],
    ids=["linked name", "list item", "article"],
)
def test_removes_unmarked_comment_thread_longer_than_article(comment):
    thread = "".join(
        comment.format(generate_text(("comment", i), 150)) for i in range(8)
    )
    page = f"{LINK_LIST_HTML}<div><div><h1>News</h1>{STORY}</div><div><h3>Opinions</h3><div>{thread}</div></div></div>"
    assert main_text(page) == f"News\n{EXPECTED}"


def test_prefers_article_with_headline_over_longer_outside_text():
    assert (
        main_text(
            f"{LINK_LIST_HTML}<article><h1>News</h1>{STORY}</article><div>{STORY * 5}</div>"
        )
        == f"News\n{EXPECTED}"
    )


@pytest.mark.parametrize("unit", ["div", "article"])
def test_interview_in_article_is_not_treated_as_comment_thread(unit):
    interview = "".join(f"<div><b>Guest:</b> {text}</div>" for text in PARAGRAPHS)
    expected = "\n".join(["News", EXPECTED, *(f"Guest: {text}" for text in PARAGRAPHS)])
    assert (
        main_text(
            f"{LINK_LIST_HTML}<{unit}><h1>News</h1>{STORY}<div>{interview}</div></{unit}>"
        )
        == expected
    )


def test_paragraphs_with_emphasis_are_not_treated_as_comment_thread():
    rest = "".join(f"<div>{text} <em>indeed</em></div>" for text in PARAGRAPHS)
    expected = "\n".join(["News", EXPECTED, *(f"{text} indeed" for text in PARAGRAPHS)])
    assert (
        main_text(f"{LINK_LIST_HTML}<div><h1>News</h1>{STORY}</div><div>{rest}</div>")
        == expected
    )


def test_keeps_article_headline_lists_links_and_short_lines():
    page = f"""<html><head><title>Site</title></head><body><header><h1>Site</h1></header>{LINK_LIST_HTML}
        <article><header><h1>Fish &amp;\n chips</h1></header><div>{STORY}</div><p>S<b>e</b>e <a href="/">this</a>.
        <ul><li>one<li>&#x32;&nbsp;&lt;b&gt;</ul><table><tr><td>a<td>b</table>end</article>"""
    assert (
        main_text(page) == f"Fish & chips\n{EXPECTED}\nSee this.\none\n2 <b>\na\nb\nend"
    )


@pytest.mark.parametrize(
    "page, text",
    [
        ("just  text", "just text"),
        (LINK_LIST_HTML, ""),
        ("</div></p><p>a<p>b</span>", "a\nb"),
        ("<![bogus]><p>a < b</p>", "a < b"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=["no markup", "only links", "stray end tags", "no tags after all", "very deep"],
)
def test_handles_malformed_and_unusual_markup(page, text):
    assert main_text(page) == text


def test_links_reduce_density():
    plain, linked = (
        composite_density(200, 4, link_chars, link_tags, 0.25)
        for link_chars, link_tags in [(0, 0), (100, 2)]
    )
    assert plain == pytest.approx(50 * math.log(201 * 4, math.log(50 + math.e)))
    assert plain > 4 * linked > 0


def test_handles_edge_cases_and_empty_input(spark):
    def run_extraction(rows):
        pages = table(
            spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
        )
        return extract_main_text(
            with_clashing_columns(pages).withColumnRenamed("key", "text")
        )

    long_text = "\n".join([EXPECTED] * 2_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>😀"),
        (None, "u", "<p>😀"),
        (3, "u", STORY * 2_000),
    ]
    expected = [
        (1, None, "", 0),
        (2, "u", "", 0),
        *[(None, "u", "😀", 1)] * 2,
        (3, "u", long_text, len(long_text)),
    ]
    assert_same_rows(run_extraction(rows), expected)
    assert run_extraction([]).isEmpty()
