from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.html_text import extract_text, render
from skyledger.llm.html_tree import Element, parse
from tests.comparing import to_sorted_records
from tests.llm.corpus import run_sql, add_conflicting_columns


def outline(node: Element | str) -> str:
    return (
        node
        if isinstance(node, str)
        else f"{node.tag}({' '.join(map(outline, node.children))})"
    )


@pytest.mark.parametrize(
    ("page", "tree"),
    [
        ("<title>t</title>a<p>b<div>c", "head(title(t)) body(a p(b) div(c))"),
        (
            "<table><td>a<td>b<tr><th>c</table>d",
            "head() body(table(tbody(tr(td(a) td(b)) tr(th(c)))) d)",
        ),
        ("<ul><li>a<ol><li>b</ol><li>c</ul>", "head() body(ul(li(a ol(li(b))) li(c)))"),
        ("<dl><dt>a<dd>b<dt>c", "head() body(dl(dt(a) dd(b) dt(c)))"),
        ("<h1>a<h2>b</h1>c</p></span><td>d", "head() body(h1(a) h2(b) c p() d)"),
        ("<b><p>a</b>b</p>c", "head() body(b(p(a b)) c)"),
        ("<svg><path/><text>a</text></svg>b", "head() body(svg(path() text(a)) b)"),
    ],
)
def test_parser_inserts_implied_tags(page, tree):
    assert outline(parse(page)) == f"html({tree})"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<h1> A\n b </h1><p>c<b>d</b> <i> e</i><br>f<div>g</div><div>h</div>",
            "A b\n\ncd e\nf\n\ng\nh",
        ),
        ("1 < 2 &amp;&nbsp;&#x41;&copy <a title='>'>b</a>", "1 < 2 & A© b"),
        (
            'a<script>"</p><!--"</SCRIPT ><style>b</style><!-- <p>c --><template><p>d</template>e',
            "ae",
        ),
        (
            "a<p hidden>b<p style='color:red; DISPLAY : none'>c</p><dialog>d</dialog>e",
            "ae",
        ),
        (
            "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</div>",
            "b",
        ),
        (
            "<details><summary>a</summary>b</details><details open><summary>c</summary>d</details>",
            "a\nc\nd",
        ),
        ("a<pre>\n b  c\n\n\td</pre>e", "a\n\n b  c\n\n\td\n\ne"),
        (
            "<ol start=9><li>a<ul><li>b<br>c</ul><li><p>d<li value=20>e</ol>f",
            "9. a\n   * b\n     c\n10. d\n20. e\n\nf",
        ),
        ("<ol reversed><li>a<li></li><li>b</ol>", "3. a\n1. b"),
        (
            "<table><caption>Stock<tr><th>Item<th>Count<tr><td>Apples<br>red<td align=right>3<tr><td><td>12</table>",
            "Stock\nItem    Count\nApples      3\nred\n        12",
        ),
        (
            "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>b<tr><td>c<td>d<td>e</table>",
            "a  wide cell  b\n   c  d       e",
        ),
        (
            "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>",
            "a  b   c  f\n   dd  e",
        ),
    ],
)
def test_renders_html_as_plain_text(page, text):
    assert render(page) == text


_TAGS = "a b p div ul ol li dl dd table caption tbody tr td th pre h1 br select option span body head html".split()


@given(
    st.lists(
        st.sampled_from(
            [*(f"<{tag}>" for tag in _TAGS), *(f"</{tag}>" for tag in _TAGS), *" " * 12]
        )
    )
)
@settings(deadline=None, max_examples=500)
def test_preserves_visible_words_in_malformed_html(parts):
    page = "".join(
        f" w{index} " if part == " " else part for index, part in enumerate(parts)
    )
    assert sorted(re.findall(r"w\d+", render(page))) == sorted(
        re.findall(r"w\d+", page)
    )


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<ul><li>x", "<table><td>x", "<b>x</i>", "<blockquote>x", "<b><p></b>x"],
)
def test_output_size_is_linear_for_deeply_nested_html(unit):
    text = render(unit * 20_000)
    assert text.count("x") == 20_000
    assert len(text) < 50 * 20_000


@pytest.mark.parametrize("tail", ["<!--", "<a b='", "<a ", "<script>", "</"])
def test_unclosed_markup_hides_only_subsequent_content(tail):
    assert render("seen" + tail * 100_001) == "seen"


def test_handles_edge_case_rows(spark):
    long_page = "<p>word" * 50_000
    rows = [
        (0, None),
        (1, ""),
        (2, "<p>a"),
        (2, "<p>a"),
        (None, f"&#{'9' * 5000};"),
        (3, long_page),
    ]
    pages_df = add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    ).selectExpr("*", "1 AS text")
    expected = [
        (None, "�"),
        (0, ""),
        (1, ""),
        (2, "a"),
        (2, "a"),
        (3, "\n\n".join(["word"] * 50_000)),
    ]
    assert to_sorted_records(extract_text(pages_df), "page_id", "text") == expected
    assert extract_text(pages_df.limit(0)).isEmpty()


def test_query_preserves_all_body_text_in_order(spark, sample):
    pages = dict(to_sorted_records(run_sql("SELECT page_id, html FROM pages", sample)))
    texts = dict(
        to_sorted_records(queries.page_texts(spark, sample), "page_id", "text")
    )
    for page_id, page in pages.items():
        body_text = html.unescape(re.sub("<[^>]*>", "", page.partition("<body>")[2]))
        assert re.sub(r"[\s*]", "", texts[page_id]) == re.sub(r"[\s*]", "", body_text)


@pytest.mark.parametrize(
    ("sheet", "text"),
    [
        ("/* .tab { display: none } */ #last { DISPLAY: none }", "a b"),
        (
            "@import 'x.css'; .tab { display: none } .tab.open { display: inline }",
            "b c",
        ),
        ("#last { display: inline } SPAN, .tab { display: none }", "c"),
        (
            ".tab { display: none } .open { display: inline } .Tab { display: inline }",
            "b c",
        ),
        ("span { visibility: hidden }", "c"),
        ("#last { visibility: hidden !important }", "a b"),
        (
            "@media print { .tab { display: none } } @media screen { .open { display: none } }",
            "a c",
        ),
        (
            "@media (max-width: 30em) { .tab { display: none } } nav #last { display: none }",
            "a b c",
        ),
        (
            ".tab { display: none } body > .open { display: block } .tab:hover { display: block }",
            "b c",
        ),
        ("} .open { display: block", "a\nb\nc"),
    ],
)
def test_css_cascade_hides_elements_conservatively(sheet, text):
    body = "<span class=tab>a</span> <span class='open tab'>b</span> <span id=last style='visibility:visible'>c</span>"
    assert (
        render(f"<style>{sheet}</style>{body}")
        == render(f"{body}<style>{sheet}</style>")
        == text
    )
    assert (
        render(
            f"<style media=print>{sheet}</style><template><style>{sheet}</style></template>{body}"
        )
        == "a b c"
    )


@given(
    st.lists(
        st.sampled_from(
            [*"{};,.#> ", "a", "/*", "*/", "@media", "display:none", "!important"]
        ),
        max_size=30,
    )
)
@settings(deadline=None, max_examples=300)
def test_malformed_css_does_not_hide_unmatched_elements(parts):
    assert render(f"<style>{''.join(parts)}</style><p class=b>c") == "c"


def test_handles_many_rules_and_elements_sharing_a_class():
    rules = "".join(f".row.n{index} {{ display: none }}" for index in range(1, 20_000))
    paragraphs = "".join(f"<p class='row n{index}'>{index}" for index in range(20_000))
    assert render(f"<style>{rules}</style>{paragraphs}") == "0"
