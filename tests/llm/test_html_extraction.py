"""Tests for HTML main text extraction. Pages and reader comments in this file are synthetic."""

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text
from votegaps.llm import queries
from votegaps.llm.html_extraction import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    extract_main_text,
    propagate_labels,
    main_text,
)
from votegaps.session import create_local_dataframe

FIRST, SECOND, OTHER = (generate_text(seed, 60, line_words=60) for seed in range(3))
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))

LAYOUTS = {
    "marked": f"""
        <title>Site</title><header><h1>Site</h1></header><nav><ul>{NAV_LINKS_HTML}</ul></nav>
        <div class="cookieNotice"><p>{OTHER}</p></div>
        <main><article><header><h1>Title</h1><p>By someone</p></header><p>{FIRST}
        <div class="ad-slot">{OTHER}</div><p>Short.<p>{SECOND}<p>The end.
        <footer>Tags</footer><section id="comments"><article><p>{OTHER}</article></section>
        </article></main><aside><p>{OTHER}</p></aside><form><p>{OTHER}</p></form>""",
    "plain containers": f"""
        <div><ul>{NAV_LINKS_HTML}</ul></div><div>Buy now</div>
        <div><h2>Title</h2><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>The end.</p></div>
        <div><ul>{NAV_LINKS_HTML}</ul></div><div>&copy; Site</div>""",
    "table": f"""
        <table><tr><td><ul>{NAV_LINKS_HTML}</ul><td><h2>Title</h2>{FIRST}<br><br>Short.<p>{SECOND}
        <p>The end.<tr><td>&copy; Site <a href="/terms">Terms of use</a></table>""",
    "unmarked comments": f"""
        <div><h2>Title</h2><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>The end.</p></div>
        <div><h3>2 Comments</h3><div><p>{OTHER}</p></div><div><p>{OTHER}</p></div></div>""",
    "a sidebar first, and a container per part": f"""
        <div><h3>About us</h3><p>{OTHER}</p></div><div><ul>{NAV_LINKS_HTML}</ul></div>
        <div><h1>Title</h1><p>{FIRST}</p><p>Short.</p></div>
        <div><p>{SECOND}</p><p>The end.</p></div><div>&copy; Site</div>""",
    "meaningless names, and comments as articles": f"""
        <div class="x1"><p>{OTHER}</p></div><div class="x2"><h1>Title</h1>
        <div class="x3"><p>{FIRST}<p>Short.<div class="x4"><a href="/">Buy now</a></div>
        <p>{SECOND}<p>The end.</div></div><article class="x5"><p>{OTHER}</p></article>""",
    "wrappers with misleading names": f"""
        <body class="sidebar"><form><div class="layout-sidebar-left"><div class="sidebar">{OTHER}
        </div><div class="entry-content"><h1>Title</h1><p>{FIRST}<p>Short.<p>{SECOND}<p>The end.
        </div></div></form>""",
}


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"]] = (page["url"], text, len(text))
    rows = queries.html_extraction(spark, sample_dir).collect()
    assert {row.page_id: tuple(row[1:]) for row in rows} == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == f"Title {FIRST} Short. {SECOND} The end."


def test_uses_density_heuristics_without_semantic_markup():
    keywords = " ".join(f"keyword{n}" for n in range(40))
    page = f'<p>Menu<p>{FIRST}<p>Short.<p>{SECOND}<p>{keywords}<p>Lone<p><a href="/">{OTHER}</a>'
    assert main_text(page) == f"{FIRST} Short. {SECOND}"


@pytest.mark.parametrize("element", ["article", "div"])
@pytest.mark.parametrize(
    "clutter",
    [
        "<p>" + "cheap watches best prices buy online discount sale " * 5,
        f"<ul>{NAV_LINKS_HTML}</ul><p>Share<ul>{NAV_LINKS_HTML}</ul>",
        f"<p>Related<ul>{NAV_LINKS_HTML}</ul>",
        f"<h3>Related</h3><ul>{NAV_LINKS_HTML}</ul>",
    ],
    ids=["advert", "between lists", "caption", "heading"],
)
def test_removes_unmarked_boilerplate_inside_article(element, clutter):
    page = f"<{element}><h1>Title</h1><p>{FIRST}{clutter}<p>{SECOND}<p>The end.</{element}>"
    assert main_text(page) == f"Title {FIRST} {SECOND} The end."


def test_keeps_article_in_language_without_known_stop_words():
    text = " ".join(f"sana{n}" for n in range(60))
    assert main_text(f"<article><p>{text}<p>{text}") == f"{text} {text}"


def test_decodes_entities_and_skips_non_visible_content():
    page = (
        '<article><p>a<b>b</b> &lt;p&gt;\n&amp;amp;&#233;&#x1F600;<script>"</p>"</script>!<br>c'
        '<!-- <p>no --><span hidden>no</span><style>p{}</style><p style="display: none">no'
    )
    assert main_text(page) == "ab <p> &amp;é😀! c"


def test_ambiguous_blocks_inherit_labels_from_nearest_classified_neighbours():
    labels = [SHORT, GOOD, SHORT, SHORT, NEAR_GOOD, SHORT, BAD, NEAR_GOOD, SHORT]
    assert propagate_labels(labels, edge=BAD) == [
        BAD,
        GOOD,
        GOOD,
        GOOD,
        GOOD,
        BAD,
        BAD,
        BAD,
        BAD,
    ]


HTML_FRAGMENTS = (
    "< > </ <! <![ ]]> <!-- --> <? & &# ; 99999999999 x a p = \" ' / \0".split()
)
HTML_FRAGMENTS += ["script", "article", "div"]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, " ", "<article>", "<p>", "</div>", "<h1>"])
    ).map("".join)
)
def test_handles_malformed_html(page):
    assert main_text(page) == main_text(page).strip()


@pytest.mark.parametrize("unfinished", ["<a ", '<a b="', "<!--"])
def test_handles_many_trailing_unterminated_tags(unfinished):
    assert main_text("<article>Text &amp" + unfinished * 100_000) == "Text &"


def test_handles_edge_case_rows(spark):
    nested_html = "<article>" + "<div><b>word" * 50_000
    rows = [
        (1, None, "old"),
        (None, "", None),
        (2, nested_html, "old"),
        (2, nested_html, "old"),
    ]
    rows += [(3, "<article>a&#" + "9" * 5_000 + ";", None)]
    pages = create_local_dataframe(
        spark, rows, "page_id long, html string, text string"
    )
    assert Counter(map(tuple, extract_main_text(pages).collect())) == {
        (1, ""): 1,
        (None, ""): 1,
        (2, " ".join(["word"] * 50_000)): 2,
        (3, "a�"): 1,
    }
    assert extract_main_text(pages.limit(0)).collect() == []
