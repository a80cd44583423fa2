"""Tests for HTML text extraction. All sites and pages are synthetic."""

import random

import pytest

from newsloom.llm.extraction import extract_text
from newsloom.llm.page_tree import parse_page
from tests.llm.samples import generate_text, with_colliding_columns
from tests.support import create_df, rows

PAGES_SCHEMA = "page_id bigint, url string, html string"

# The boilerplate in these templates cannot be identified by tag or class name.
TEMPLATES = {
    "bare": """<div><h1>The Daily Site</h1><p>All the news that nobody has heard of yet</p></div>
        <div><div><h1>{title}</h1>{paragraphs}<div>Tell a friend about this story</div></div>
        <div><p>{teaser}</p></div></div><div>Page {number}, all rights reserved</div>""",
    "untitled": """<div class=x1>Welcome to a site with a long and unchanging greeting</div>
        <div class=y><p>{title}</p>{paragraphs}</div><div class=z>Updated 2017-{number}</div>""",
    "debate": """<div class=a><h1>{title}</h1>{paragraphs}</div><div class=b>{chatter}</div>""",
    "split": """<div class=a><h1>{title}</h1></div><div class=b>{paragraphs}</div><div>Top</div>""",
    "table": """<table><tr><td><a href=/a>Home</a><br><a href=/{number}>{teaser}</a>
        <td><h1>{title}</h1>{paragraphs}<td>Weather, shares and the lottery</table>""",
}
SEMANTIC_HTML_TEMPLATE = """<!DOCTYPE html><html><head><title>{teaser}</title><script>a = "</p><p>b"</script>
    <body><form><div class="layout has-sidebar"><header><h1>Site</h1></header><nav>{teaser}</nav>
    <div id="cookie-notice">{teaser}</div><main><article class="a with-ads"><header>
    <h1>{title}</h1></header>
    {paragraphs}<div class="ad">{teaser}</div><p hidden>{teaser}</p><button>{teaser}</button>
    <section id=comments><article><p>{teaser} {teaser} {teaser}</article></section></article>
    </main><aside>{teaser}</aside><form><label>{teaser}<input></form></div><footer>{teaser}"""


def generate_page(rng, template, page_number):
    blocks = [
        generate_text(rng, 5),
        *(generate_text(rng, rng.randint(20, 40)) for _ in range(rng.randint(1, 4))),
    ]
    blocks += ["A passage that many articles quote."] * (page_number % 2)
    paragraphs = "".join(f"<p>{block}</p>" for block in blocks[1:])
    fields = {
        "title": blocks[0],
        "paragraphs": paragraphs,
        "teaser": generate_text(rng, 9),
    }
    comments = "".join(f"<p>{generate_text(rng, 30)}" for _ in range(4))
    return template.format(number=page_number, chatter=comments, **fields), "\n".join(
        blocks
    )


def run_extraction(spark, urls_and_html):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, *page) for page_id, page in enumerate(urls_and_html)],
    )
    return [
        text
        for _, text in rows(
            extract_text(with_colliding_columns(pages_df)), "page_id", "text"
        )
    ]


@pytest.mark.parametrize("limits", [None, "beyond_limits"])
def test_learns_and_removes_boilerplate_per_site(spark, request, limits):
    if limits:
        request.getfixturevalue(limits)
    rng = random.Random(18)
    pages = [
        (f"https://{host}.example:{n}/{n}", *generate_page(rng, template, n))
        for host, template in TEMPLATES.items()
        for n in range(12)
    ]
    pages += pages[:1] * 18
    pages += [
        (f"http://alone{n}.example", *generate_page(rng, SEMANTIC_HTML_TEMPLATE, n))
        for n in range(3)
    ]
    pages += [
        ("http://copies.example", *generate_page(rng, SEMANTIC_HTML_TEMPLATE, 0))
    ] * 5
    assert run_extraction(spark, [page[:2] for page in pages]) == [
        text for *_, text in pages
    ]


def test_extracts_article_text_from_siblings_of_headline_container(spark):
    layouts = [
        "<div><section>{0}{1}</section><section>{2}</section><section>{3}{4}</section></div>",
        "<section>{0}{1}{2}{3}</section><section>{4}</section>",
        "<div class=a>{0}{1}{2}</div><div class=b>{3}{4}</div>",
        "<div><div class=a>{0}{1}{2}{3}</div><div class=b>{4}</div></div>",
        "<div class=intro>{0}{1}{2}{3}</div><div class=body>{4}</div>",
        "<div><div>{0}{1}{2}</div>{3}{4}</div>",
        "<div><div>{0}{1}{2}{3}</div><div>{4}</div><div>{thread}</div><div>{notice}</div></div>",
    ]
    rng, pages, expected = random.Random(20), [], []
    notice = f"<p>{generate_text(rng, 30)}<p>{generate_text(rng, 30)}"
    for site_id, layout in list(enumerate(layouts)) * 6:
        title, *body = [
            generate_text(rng, 5),
            *(generate_text(rng, 40) for _ in range(4)),
        ]
        # Synthetic reader comments, identifiable only by their author and date lines.
        comments = "".join(
            f"<p>{generate_text(rng, 2)}, {day} May 2017<p>{generate_text(rng, 30)}"
            for day in (3, 4)
        )
        elements = f"<h1>{title}</h1>", *(f"<p>{block}</p>" for block in body)
        pages.append(
            (
                f"//site{site_id}.example",
                layout.format(*elements, thread=comments, notice=notice),
            )
        )
        expected.append("\n".join([title, *body]))
    assert run_extraction(spark, pages) == expected


def test_line_is_boilerplate_only_on_site_that_repeats_it(spark):
    rng = random.Random(19)
    hosts = ["//lone.example", *["//many.example"] * 8]
    single_page_text, *multi_page_texts = run_extraction(
        spark, [(h, generate_page(rng, TEMPLATES["bare"], 0)[0]) for h in hosts]
    )
    assert "Tell a friend" in single_page_text and not any(
        "Tell a friend" in text for text in multi_page_texts
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a&amp;b &lt;i&gt;&#x41;&nbsp;\n c<b>d</b> </p>", ["a&b <i>A cd"]),
        (
            "<P><b>one<br><p>two</b> more<ul><li>x<li>y</ul>z",
            ["one", "two more", "x", "y", "z"],
        ),
        ('<p title="a>b">1 < 2 <!-- <p>no --> <img alt=x>ok', ["1 < 2 ok"]),
        (
            "<style>p{}</style><svg><text>no</text></svg><svg/>a<script>never closed",
            ["a"],
        ),
        ('<div style="display: none"><p>no</div></span></p>yes<a href="cut', ["yes"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=["references", "unclosed", "brackets", "raw", "hidden", "huge reference"],
)
def test_parse_page_tolerates_malformed_html(html, blocks):
    assert [block["text"] for block in parse_page(html)["blocks"]] == blocks


def test_handles_edge_case_pages(spark):
    long_page_lines = [f"line {'x' * (n % 50)}".strip() for n in range(20_000)]
    expected_by_html = {
        None: "",
        "": "",
        "<nav>menu</nav><footer>notice</footer>": "",
        "plain  text": "plain text",
        "<div>" * 3000 + "deep": "deep",
        "<article><p>" + "<p>".join(long_page_lines): "\n".join(long_page_lines),
    }
    urls = [None, "", "not a url", "://", "http://[", None]
    assert run_extraction(spark, list(zip(urls, expected_by_html))) == list(
        expected_by_html.values()
    )
