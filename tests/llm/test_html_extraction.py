"""Test single-page text extraction and host-level consensus. All inline pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import LONG_TEXT, sort_rows
from tickloom.llm.html_extraction import extract_main_text
from tickloom.llm.html_page import Page
from tickloom.llm.queries import main_texts
from tickloom.session import settings

FULL_PAGE = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>x="</p><p>"</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><div id="cookie-notice">We use cookies</div>
<ul class="menu"><li><a href="/">Home</a></ul><main><article class="post-17 tag-social">
<header><h1>Head&shy;line</h1></header><!-- <p>old</p> --><P title="a > b">One  <B>bold</B>er
word<br>on &lt;two&gt; lines&#33;<div class="ad-slot">Buy</div><ul><li>first<li>second</ul>
<p>Last<span hidden> secret</span><button>Like</button><form><label>Name</label></form>
<section id="comments"><article><p>A reader's comment that is a good deal longer than the article itself, by far.
</article></section></article><aside>More</aside></main><footer>&copy; Site</footer>"""


def extract_text(markup):
    page = Page(markup)
    return page.text(page.best()) if page.best() else ""


@pytest.mark.parametrize(
    "markup, expected",
    [
        (
            FULL_PAGE,
            "Head\xadline\n\nOne bolder word on <two> lines!\n\nfirst\n\nsecond\n\nLast",
        ),
        ("no markup, 1 < 2 &amp; 3 > 2", "no markup, 1 < 2 & 3 > 2"),
        ("<p><b>never closed<br><p>next</i></div><a href='cut", "never closed\n\nnext"),
        (
            "<form><nav>Home</nav><div><h1>Title</h1><p>The whole story</div></form>",
            "Title\n\nThe whole story",
        ),
        (
            "<div class='with-sidebar'><main>Story</main><div class=sidebar>Long list of links</div></div>",
            "Story",
        ),
        (
            "<div><p>Story <svg/>goes on</div><div><a href=/a>Many links are here</a></div><nav>Home",
            "Story goes on",
        ),
        (
            "<nav>Home</nav><article></article><footer>End</footer><script>never closed",
            "",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>start" + "<a x='" * 20_000, "start"),
    ],
    ids=range(9),
)
def test_extracts_article_text(markup, expected):
    assert extract_text(markup) == expected


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' x&",
                "<p>",
                "</p>",
                "<div",
                "</div>",
                "<nav>",
                "<!--",
                "<h1>",
                "<a>",
            ]
        )
    )
)
def test_normalises_whitespace_for_arbitrary_markup(fragments):
    text = extract_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_host_consensus_corrects_wrong_extraction(spark, broadcast_limit):
    teaser = "A teaser that every page of the site has."

    def build_page(story_id, story):
        return f"<nav>{'Menu ' * 50}</nav><div class=story-{story_id}><p>{story}</div><div class=box><p>{teaser}</div>"

    story = "A long story. " * 20 + "End."
    cases = [
        (f"https://news.test/{i}", build_page(i, story), story, True)
        for i in range(200)
    ]
    cases += [
        cases[0],
        ("https://NEWS.test/short", build_page(7, "Brief."), "Brief.", True),
        ("https://news.test/long", build_page(8, LONG_TEXT), LONG_TEXT, True),
        (
            "https://news.test/other-layout",
            "<section>Elsewhere</section>",
            "Elsewhere",
            False,
        ),
        ("https://news.test/null", None, "", False),
        ("https://lone.test/short", build_page(7, "Brief."), teaser, False),
        (None, build_page(7, "Brief."), teaser, False),
        ("no url", "", "", False),
    ]
    pages = spark.createDataFrame(
        [case[:2] for case in cases], "url string, html string"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        result = (
            extract_main_text(pages).select("url", "text", "by_consensus").collect()
        )
    assert sort_rows(result) == sort_rows(
        (url, text, by_consensus) for url, _, text, by_consensus in cases
    )


def test_extracts_article_elements_from_sample_pages(spark, data_dir):
    expected = []
    for page in pq.read_table(data_dir / "sf0.01/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(
        row[:4] for row in main_texts(spark, str(data_dir / "sf0.01")).collect()
    ) == sorted(expected)
