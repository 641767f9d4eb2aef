"""Tests for inferring per-host page templates and extracting only the slots that contain article text."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.extraction.articles import extract_article_text, extract_articles
from clickloom.llm.extraction.markup import ParsedPage
from clickloom.llm.extraction.templates import TemplateToken, assign_slots
from clickloom.operators import joins
from tests.llm.support import generate_text, table, add_conflicting_columns
from tests.support import collect_sorted

PAGE_SCHEMA = "page_id long, url string, html string"
QUOTE = "A saying that many articles repeat."
HTML_FRAGMENTS = '< > </ <p> </p> <li> <div> </div> <td> <h1> <svg> <script> <!-- =" &# 9 x <main>'.split()


def make_article(page_id):
    """Return a title followed by paragraphs. Article 0 is much shorter than its surrounding boilerplate."""
    paragraphs = [
        generate_text(10 * page_id + n, 80 if page_id else 4)
        for n in range(1 + page_id % 3)
    ]
    return [f"Title {page_id}", *paragraphs, *[QUOTE] * (page_id % 2)]


def make_non_semantic_page(page_id):
    """Build a page without semantic markup, so the article can only be identified by comparing pages."""
    title, *paragraphs = make_article(page_id)
    comments = "".join(
        f"<div><p>{generate_text(-page_id - n, 9)}</p><p>Answer this</p></div>"
        for n in range(page_id % 3)
    )
    return (
        "<div><p>Welcome to the Daily Example, the paper for everybody.</p></div>"
        f"<div><div><h2>{title}</h2><p>{'</p><p>'.join(paragraphs)}</p><p>Get our weekly letter!</p></div>"
        f"<div><p>Also today</p><p>{generate_text(1000 + page_id, 30)}</p></div><div>{comments}</div></div>"
        f"<div>Page made in {page_id} ms</div>"
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_template_extracts_article_without_semantic_markup(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [
            (n, f"https://Daily.example/{n}", make_non_semantic_page(n))
            for n in range(14)
        ],
    )
    assert collect_sorted(extract_articles(pages_df), "page_id", "text") == [
        (n, "\n".join(make_article(n))) for n in range(14)
    ]
    assert all(
        extract_article_text(ParsedPage(make_non_semantic_page(n)), {})
        != "\n".join(make_article(n))
        for n in range(14)
    )


def test_excludes_ads_and_long_comments_inside_article_container(spark):
    def make_page(page_id):
        title, *paragraphs = make_article(page_id)
        ad_html = f'<div class="k"><h4>From our partners</h4><p>{generate_text(500 + page_id, 12)}</p></div>'
        comments = (
            f'<div class="q"><p>{generate_text(-9 * page_id - n, 200)}</p><p>Answer</p></div>'
            for n in range(3)
        )
        return f"<div><h1>{title}</h1>{ad_html}<p>{'</p><p>'.join(paragraphs)}</p>{''.join(comments)}</div>"

    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [(n, "http://blog.example/", make_page(n)) for n in range(8)],
    )
    assert collect_sorted(extract_articles(pages_df), "page_id", "text") == [
        (n, "\n".join(make_article(n))) for n in range(8)
    ]


def test_text_shared_by_revisions_is_not_treated_as_template(spark):
    revisions = [
        [
            "Title",
            generate_text(0, 50),
            f"{generate_text(1, 60)} version {n}",
            generate_text(2, 50),
        ]
        for n in range(8)
    ]
    html_pages = [
        f"<div><p>Site</p></div><div><p>{'</p><p>'.join(blocks)}</p></div>"
        for blocks in revisions
    ]
    extracted_df = extract_articles(
        table(
            spark,
            PAGE_SCHEMA,
            [(0, "http://wiki.example/", html) for html in html_pages],
        )
    )
    assert collect_sorted(extracted_df, "text") == [
        ("\n".join(blocks),) for blocks in revisions
    ]


def test_assign_slots_flags_overlapping_and_out_of_order_classes():
    outer = [TemplateToken(1, index, 3, 0) for index in range(3)]
    inner = [TemplateToken(2, index, 2, 0) for index in range(2)]
    template = dict(zip((10, 11, 12, 20, 21), outer + inner))
    expected_slots = [0, 10, 10, 20, 20, 10, 20, 10, 10, 11, 0]
    assert assign_slots([10, 7, 20, 8, 21, 20, 21, 9, 11, 12, 6], template) == (
        expected_slots,
        set(),
    )
    assert assign_slots([10, 20, 11, 21, 12], template)[1] == {2}
    assert assign_slots([10, 12, 11], template)[1] == {1}


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;lt; <b>b</b>c&nbsp;&#x41;\n d<br>e<p>f", "a &lt; bc A d\ne\nf"),
        (
            '<title>t</title><script>x="</p><p>y"</script><style>p{}</style><!-- <p>z --><P title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<nav>menu</nav><header>top</header><p>body</p><aside>side</aside><footer>foot</footer>",
            "body",
        ),
        (
            '<article><p>a<div class="adSlot">buy</div><form>mail<button>go</button></form><p>b</article>',
            "a\nb",
        ),
        (
            '<article>short</article><div id="comments"><article>a very long remark</article></div>',
            "short",
        ),
        (
            "<article><header><h1>Title</h1></header><p>short</p></article><div>much longer text</div>",
            "Title\nshort",
        ),
        (
            '<form><div class="has-sidebar"><main><p>wrapped</p></main></div></form>',
            "wrapped",
        ),
        (
            '<ul><li><a href="/">Home</a></ul><p>See <a href=/x>this</a>.<ul><li>one<li>two</ul>',
            "See this.\none\ntwo",
        ),
        (
            f"<div><h1>Title</h1></div><div><p>{'long ' * 40}</p></div>",
            "Title\n" + " ".join(["long"] * 40),
        ),
        (
            "<section><p>one</p></section><section><p>a longer second</p></section>",
            "one\na longer second",
        ),
        (
            '<p hidden>no</p><p>yes<svg><text>no</text></svg></p><div class="cookie-notice">no</div></div></p>',
            "yes",
        ),
        (f"a&#{'9' * 5000};b", "a\ufffdb"),
        (
            f"<div><h1>T</h1><div>one</div><div>{'x' * 99}</div></div><div>side</div>",
            f"T\none\n{'x' * 99}",
        ),
        (
            '<div class="c1">side</div><div class="c2 x7ad3"><p>the longer story</p></div>',
            "the longer story",
        ),
        (
            "<table><tr><td>side<td>the longer<br>story<tr><td>foot</table>",
            "the longer\nstory",
        ),
        (
            f"<div><h1>T</h1><p>the story</p></div><div>{'<div>remark</div>' * 9}</div>",
            "T\nthe story",
        ),
        ("<nav>only furniture</nav>", ""),
        ('plain text, cut <a href="x', "plain text, cut"),
    ],
)
def test_extracts_single_page_without_template(html, text):
    assert extract_article_text(ParsedPage(html), {}) == text


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_arbitrary_markup(fragments):
    assert all(
        block == block.strip()
        for block in extract_article_text(ParsedPage("".join(fragments)), {}).split(
            "\n"
        )
    )


@pytest.mark.parametrize(
    "piece", ["<div>", "<svg>", "<a b='", "<script ", "</p>", "<", "&#1"]
)
def test_repeated_malformed_markup_does_not_hang(piece):
    assert extract_article_text(ParsedPage("text " + piece * 100_000), {}).startswith(
        "text"
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 60_000)
    duplicate_html = "<div><h1>Title</h1><p>The same article everywhere.</p></div>"
    rows = [
        (1, None, None),
        (2, "http://a.example/", ""),
        (3, "no host", f"<p>{long_text}"),
        (None, None, "<p>x"),
    ]
    rows += [
        (4, "http://mirror.example/", f"{duplicate_html}<footer>{i // 2}</footer>")
        for i in range(20)
    ]
    extracted_df = extract_articles(
        add_conflicting_columns(
            table(spark, PAGE_SCHEMA, rows), "text", "host", "template"
        )
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, long_text),
        *[(4, "Title\nThe same article everywhere.")] * 20,
        (None, "x"),
    ]
    assert collect_sorted(extracted_df, "page_id", "text", "host") == [
        (*row, "clash") for row in expected
    ]


def test_handles_empty_input(spark):
    assert extract_articles(table(spark, PAGE_SCHEMA)).collect() == []
