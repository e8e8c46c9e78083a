"""Tests for HTML text extraction and boilerplate removal. All pages and URLs are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagloom.llm import queries, site_templates
from tagloom.llm.html_blocks import extract_blocks
from tests.llm.corpora import (
    TextGenerator,
    to_sorted_tuples,
    table,
    with_conflicting_columns,
)

HTML_FRAGMENTS = (
    "< > </ <! <![ <? -- p li tr td a b nav script x &# ; &#xD800; \0".split()
)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a &amp;\n <b>b</b>c&#233;<br>d<p>e &lt;p&gt;", ["a & bcé d", "e <p>"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->text",
            ["text"],
        ),
        (
            "<nav>n</nav><p>out<article><h1>h</h1><p><b>in<br></article><footer>f",
            ["h", "in"],
        ),
        (
            "<article><header><h1>h</h1>by me</header>a<aside>s</aside>b</article>",
            ["h", "a", "b"],
        ),
        ("<article>a</article><div id=comments><article>first!</article></div>", ["a"]),
        (
            "<body class=sidebar><div class='has-sidebar'>a<div class=ad-slot>buy</div></div>",
            ["a"],
        ),
        ("<form><label>name</label><main>a<form>b</form></main></form>", ["a"]),
        ("<article class='post tag-social'>a <span hidden>b</span></article>", ["a"]),
        (
            "<ul><li><a>Home</a><li>see <a>this</a> page</ul><td>x<td>y",
            ["see this page", "x", "y"],
        ),
        (
            "<div class=content-sidebar><main>a<p class=cookieBanner>b</main>c</div>",
            ["a"],
        ),
        (f"a<![b c]>&#{'9' * 5000};", ["a\ufffd"]),
        ("<p>1 < 2 " + "<a " * 100_000, ["1 < 2"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
    ],
    ids=range(13),
)
def test_extracts_text_blocks_from_html(page, blocks):
    assert [block.text for block in extract_blocks(page)] == blocks


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(block.text for block in extract_blocks("".join(fragments)))


def test_removes_per_host_boilerplate_without_semantic_markup(either_spark):
    generator = TextGenerator()
    rows = []
    expected = []

    def add_page(url, page, *expected_blocks):
        rows.append((len(rows), url, page))
        expected.append(
            (
                len(expected),
                url,
                "\n\n".join(expected_blocks),
                len("\n\n".join(expected_blocks)),
            )
        )

    for n in range(13):
        story, quote = generator.text(30), ["a quote"] * (n % 2)
        add_page(
            f"https://A.example:80/{n}",
            f"<div>Welcome</div><div><p>{story}</div><div>Bye</div>",
            story,
        )
        paragraphs = "".join(
            f"<p>{text}</p>" for text in [story, *quote, "Sign up today"]
        )
        add_page(
            f"http://b.example/{n}", f"<article>{paragraphs}</article>", story, *quote
        )
        add_page(f"http://copies.example/{n}", f"<p>one page<!-- {n} -->", "one page")
        add_page(None, f"<div>Welcome</div><p>{story}", "Welcome", story)
    add_page("http://c.example/", "<div>Welcome</div><p>🙂", "Welcome", "🙂")
    add_page("https://a.example/null", None)
    add_page("not an address", "")
    pages_df = table(either_spark, [*rows, rows[0]], queries.TABLE_SCHEMAS["pages"])
    result_df = site_templates.extract_main_text(
        with_conflicting_columns(pages_df)
    ).drop("n_template_blocks")
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        [*expected, expected[0]]
    )


def test_removes_per_section_templates_on_large_host(either_spark):
    expected_blocks_by_page = {}
    for n in range(180):
        story = f"story {n}"
        notice = f"Welcome to section {n % 3}"
        quote = f"quote {n % 18}"
        expected_blocks_by_page[
            f"//a.example/{n}", f"<div>{notice}</div><p>{story}<p>{quote}"
        ] = (story, quote)
        expected_blocks_by_page[
            f"//b.example/{n}", f"<article><p>{notice}<p>{story}</article>"
        ] = (notice, story)
        expected_blocks_by_page[f"//a.example/copy/{n}", "<p>one page"] = ("one page",)
        expected_blocks_by_page[
            f"//{n}.example/", f"<div>{notice}</div><p>{story}<p>{quote}"
        ] = (notice, story, quote)
    rows = [(n, *page) for n, page in enumerate(expected_blocks_by_page)]
    result_df = site_templates.extract_main_text(
        table(either_spark, rows, queries.TABLE_SCHEMAS["pages"])
    )
    assert to_sorted_tuples(
        result_df.select("url", "text").collect()
    ) == to_sorted_tuples(
        (url, "\n\n".join(blocks))
        for (url, _), blocks in expected_blocks_by_page.items()
    )


def test_extracts_only_article_text_from_sample_data(spark, medium_dir):
    def extract_article_text(page):
        parts = re.split(
            "<h1>|<p>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    pages = queries.load(spark, medium_dir, "pages").collect()
    text_by_id = dict(
        queries.page_texts(spark, medium_dir).select("page_id", "text").collect()
    )
    assert text_by_id == {
        page.page_id: extract_article_text(page.html) for page in pages
    }
