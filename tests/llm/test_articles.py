"""Test article extraction on hand-written, synthetic HTML pages."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.articles import extract_articles, main_text
from reelmart.operators.frames import create_literal_df
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows

ONE = "The river rose overnight, flooding the lower town, the market, and two nearby schools."
SECOND_PARAGRAPH = "By noon, volunteers had filled sandbags, moved the archive, and opened the town hall."
UNRELATED_PARAGRAPH = (
    "Well, honestly, I think, as always, that, whatever they say, this, too, will pass."
)
LINKS = "".join(
    f'<li><a href="/{n}">Another story, and more, number {n}</a>' for n in range(30)
)
ARTICLE_HTML = f"<p>{ONE}</p><p>{SECOND_PARAGRAPH}</p>"
HTML_FRAGMENTS = '<p> </p> <div> </div> <li> <td> </body> <svg> </svg> <a/href> <article> <nav> < > & x, ="'
HTML_FRAGMENTS += " <form> <b/hidden> <b> </b>"


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site</header><nav>Home</nav><article>{ARTICLE_HTML}</article><aside>{UNRELATED_PARAGRAPH}</aside>",
        f"<div><ul>{LINKS}</ul></div><div><div>{ARTICLE_HTML}</div></div><div>Imprint</div>",
        f"<table><tr><td>Menu<td>{ONE}<br>{SECOND_PARAGRAPH}<td>Weather</table>",
        f"<div><div>{ONE}</div><div>{SECOND_PARAGRAPH}</div></div><div>Short note</div>",
        f'<div class="part"><p>{ONE}</div><div>Buy now</div><div class="part"><p>{SECOND_PARAGRAPH}</div>',
        f'<p>{ONE}</p><div id="story"><p>{SECOND_PARAGRAPH}</p></div><p>Back to top</p>',
        f'<main>{ARTICLE_HTML}<section id="userComments"><article>{f"<p>{UNRELATED_PARAGRAPH}" * 20}</section></main>',
        f'<article><p>{ONE}<div class="ad-slot">Buy</div><p>{SECOND_PARAGRAPH}<form>Name<input></form>',
        f'<div role="dialog">{UNRELATED_PARAGRAPH}</div><div class="page has-sidebar">{ARTICLE_HTML}<ul>{LINKS}</ul>',
        f'<div><p hidden>{UNRELATED_PARAGRAPH}<p style="display: none">{UNRELATED_PARAGRAPH}{ARTICLE_HTML}<button>More</button></div>',
        f'<title>T</title><script>x = "</p><p>{UNRELATED_PARAGRAPH}"</script><!-- <p>{UNRELATED_PARAGRAPH} -->{ARTICLE_HTML}<style>p',
        f'<form><nav>Home</nav><ARTICLE title="a > b">{ARTICLE_HTML}</ARTICLE></form>',
        f'<p>Skip</p><div class="content-sidebar-wrap"><main>{ARTICLE_HTML}</main><aside>Also</aside>',
        f"</div></p><article><section><p><b>{ONE}</section><section><p>{SECOND_PARAGRAPH}",
        f'<a href="#c">Skip</a><form><div id="menu">Home</div><div id="content">{ARTICLE_HTML}</div>',
        f'<p>Skip<div class="content-sidebar-wrap"><div id="post">{ARTICLE_HTML}</div><aside>{UNRELATED_PARAGRAPH}',
        f"<p>Skip</p><form><nav>Home</nav><article>{ARTICLE_HTML}</article></form>",
        f'<p>{ONE}<span hidden><span>a</span> b</span><p><a style="display:none">c</a>{SECOND_PARAGRAPH}',
        f'<body style="display:none"><p><i class="hidden-xs">{ONE}</i><span hidden>a<p>{SECOND_PARAGRAPH}',
        f'<article><div class="article-body ads-enabled"><p>{ONE}</div><p>{SECOND_PARAGRAPH}</article>',
        f'<article><p id="3ad4">{ONE}<p class="css-ad9f">{SECOND_PARAGRAPH}<div id="ad2">Buy</div></article>',
        f'<article><p>{ONE}<span class="ad">Buy</span><p>{SECOND_PARAGRAPH}</p><ins id="topAdvert">Buy</ins>',
        f'<div class="css-1x9">{ARTICLE_HTML}</div><div class="css-7k2">Imprint</div>',
    ],
)
def test_extracts_only_article_text(page):
    assert main_text(page) == f"{ONE} {SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "furniture",
    [
        f'<form><div class="text">{UNRELATED_PARAGRAPH}</div></form>',
        f'<div class="comments"><div class="text">{UNRELATED_PARAGRAPH}</div><div class="reply">Reply</div>',
    ],
)
def test_removes_boilerplate_when_article_is_short_or_missing(furniture):
    assert main_text(f"<div><p>Closed today.</p></div>{furniture}") == "Closed today."
    assert main_text(furniture) == ""


def test_blocks_are_decoded_trimmed_and_joined():
    page = (
        "<article><header><h1> Fish &amp;\n\tchips </h1></header><p>caf&eacute;&#x20;<i>au</i> "
        "l<b>ai</b>t&nbsp;&lt;p&gt; 1 < 2<p>Hi.<ul><li>a<li>b</ul><p><a href='/'>Source</a>"
    )
    assert main_text(page) == "Fish & chips café au lait <p> 1 < 2 Hi. a b Source"


def test_keeps_whole_article_when_one_section_is_long():
    page = f"<article><h1>Title</h1><section>{ARTICLE_HTML * 30}</section><section><p>End.</article>"
    assert main_text(page) == " ".join(["Title", *[ONE, SECOND_PARAGRAPH] * 30, "End."])


def test_selects_first_container_on_tie():
    html_template = "<div>" * 6 + "<p>{}" + "</div>" * 6
    assert (
        main_text(
            html_template.format("First one.") + html_template.format("Other one.")
        )
        == "First one."
    )


@pytest.mark.parametrize(
    "unit", ["<div>", "</div>", "<a b='", '<a b="x ', "<!--", "<", "<script "]
)
def test_parses_deeply_nested_or_unclosed_markup_in_linear_time(unit):
    assert main_text(f"<article>{ONE}</article>" + unit * 100_000).startswith(ONE)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split())))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_very_long_pages(spark):
    def extract(rows):
        pages_df = create_literal_df(
            spark, rows, "page_id long, url string, html string, text string"
        )
        return extract_articles(with_clashing_columns(pages_df))

    rows = [
        (1, "a", None, ""),
        (2, None, "", ""),
        (3, "c", "<nav>Only a menu</nav>", ""),
        (None, "d", "plain text", "plain text"),
        *[(4, "e", ARTICLE_HTML, f"{ONE} {SECOND_PARAGRAPH}")] * 2,
        (5, "f", ARTICLE_HTML * 10_000, " ".join([ONE, SECOND_PARAGRAPH] * 10_000)),
    ]
    result_df = extract([(*row[:3], "extra") for row in rows])
    assert_rows(result_df, [(*row[:2], row[3]) for row in rows])
    assert extract([]).collect() == []
