"""Test HTML text extraction against hand-written layouts and Python's built-in HTML parser."""

from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import to_multiset
from wakeline.llm import queries
from wakeline.llm.html_text import extract_text
from wakeline.llm.kernels.html_layout import visible_texts

LAYOUT_CASES = {
    "<h1>Title</h1><p>one  <b>two</b>\n three<p>four<br>five<br><br>six": "Title\n\none two three\n\nfour\nfive\n\nsix",
    "<div>a</div><div> </div><div>b<span>c</span> <i> d</i></div>e": "a\nbc d\ne",
    "<p><b>open<p>next</b> one</p>tail</p>end": "open\n\nnext one\n\ntail\n\nend",
    "<b><div>in</b>side</div><h1>one<h2>two</h1>three": "inside\n\none\n\ntwo\n\nthree",
    "<head><title>no</title><style>p{}</style><script>'</p><p>no'</script><body>yes<!-- <p>no -->": "yes",
    "a<p hidden>no<p>b<div style='DISPLAY : none !important'><p>no</div><template><td>no</template>c": "a\n\nb\n\nc",
    "<div style=visibility:hidden>no<i style='visibility:visible'>yes</i></div><dialog>no</dialog>": "yes",
    "<ul><li hidden>no<li>a<ul><li>b<br>c</ul><li>d</ul>": "- a\n  - b\n    c\n- d",
    "<ol start=9><li>a<li>b<br>c<li value=2>d</ol><ol reversed><li>e<li>f": "9. a\n10. b\n    c\n2. d\n\n2. e\n1. f",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>quoted</blockquote>": "term\n  meaning\nnext\n\n  quoted",
    "x<pre>\n  a  <b>b</b>\r\n\n\tc\n</pre>y": "x\n\n  a  b\n\n\tc\n\ny",
    "&lt;p&gt; &amp &eacute;&#x41;&#000000000066;&nbsp;&nbsp;1 < 2 <3 &bogus;": "<p> & éAB  1 < 2 <3 &bogus;",
    '<a title="x > y" href=z>link</a><img alt=no><svg><title/><text>seen</text></svg><a href="cut': "linkseen",
    "<span style=display:block>a</span><div style=display:inline>b</div>c<select><option>d<option>e": "a\nbc\nd\ne",
    "<table><caption>Ports<tr><th>Name<th>Calls<tr><td>Rotterdam<td>7<tr><td>東京<td>12</table>": (
        "Ports\nName      | Calls\nRotterdam | 7\n東京      | 12"
    ),
    "<table><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<br>d<td>y</table>": (
        "a | wide cell | z\n  | b | c     | y\n  |   | d"
    ),
    "<table>stray<tbody><tr><td><table><tr><td>a<td>b</table><td>c</div></table><td>d": "stray\na | b | c\n\nd",
}
CSS_CASES = {
    "<style>.ad, #x, U.y {display: none}</style>a<i class='b ad'>no</i><i id=x>no</i><u class=y>no</u><u>b": "ab",
    "<i class=late>no</i><i class=LATE>a</i><style>@import 'x'; /* } */ .late {content: '}'; display: none": "a",
    "<style>#k{display:block} .a{display:none} i{display:block}</style><i class=a>no</i>a<i class=a id=k>b</i>": "ab",
    "<style>.a{display:none} .b{display:flex} .c{display:none}</style><i class='a b'>a</i><i class='b c'>no": "a",
    "<style>i{display:none} b{display:none!important}</style><i style=display:inline>a<b style=display:inline>no": "a",
    "<style>p{visibility:hidden} b{visibility:visible} u{display:inline}</style><u hidden>a</u><p>no<b>b": "a\n\nb",
    "<style>nav i, i:not(.a, i, .b), i[x] {display:none} @media print {i {display:none}}</style><i>a": "a",
    "<style>i, b, u {display:none} .open > i, p:hover b {display:block} @media x {u{display:block}}</style>"
    "<i>a</i><b>no</b><u>b": "ab",
    "<style media=print>i{display:none}</style><template><style>i{display:none}</style></template><i>a": "a",
    "<!-- <style>i{display:none}</style> --><style>body, i::before {display:none}</style><body><i>a": "a",
}
TAGS = "p div b a li ul ol table tr td tbody caption pre h1 br dd select option form".split()
HTML_FRAGMENTS = [*(f"<{tag}>" for tag in TAGS), *(f"</{tag}>" for tag in TAGS)]
HTML_FRAGMENTS += ["<td colspan=2 rowspan=0>", "<td rowspan=2>", "@", " "]


def extract_visible_text(html):
    return visible_texts(pa.array([html]))[0][0].as_py()


class VisibleTextParser(HTMLParser):
    """Collect all text outside title, script and style elements, with whitespace removed."""

    def __init__(self, html):
        super().__init__()
        self.shown, self.inside = "", None
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.inside = tag
        self.shown += "-" * (tag == "li")

    def handle_endtag(self, tag):
        self.inside = None

    def handle_data(self, data):
        self.shown += (
            "" if self.inside in ("title", "script", "style") else "".join(data.split())
        )


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_layout(html):
    assert extract_visible_text(html) == LAYOUT_CASES[html]


@pytest.mark.parametrize("html", CSS_CASES)
def test_css_hides_only_unambiguously_matched_elements(html):
    assert extract_visible_text(html) == CSS_CASES[html]


@pytest.mark.parametrize(
    "fragment", ["{", "}", "/*", "'", "(", "a ", ".a", "b{display:none}", "a,"]
)
def test_pathological_css_is_parsed_in_linear_time(fragment):
    assert (
        extract_visible_text(
            "<i>shown</i>" * 1_000 + f"<style>{fragment * 30_000}{{display:none}}"
        )
        == "shown" * 1_000
    )


@settings(max_examples=1_000)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS) | st.just("@"), max_size=40))
def test_malformed_html_preserves_visible_text(fragments):
    assert extract_visible_text("".join(fragments)).count("@") == fragments.count("@")


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<span></div>"]
)
def test_deep_nesting_preserves_visible_text_and_omits_hidden_text(opening):
    text = extract_visible_text(f"{opening}@" * 10_000 + "<i hidden>no</i>")
    assert (text.count("@"), text.count("no")) == (10_000, 0)


@pytest.mark.parametrize(
    "fragment", ["<a ", "<!--", '<a b="', "<", "&#1", "1", "<script>"]
)
def test_unterminated_markup_is_parsed_in_linear_time(fragment):
    assert extract_visible_text("shown &#" + fragment * 200_000).startswith("shown")


def test_accumulating_rowspans_preserve_text_with_bounded_line_width():
    lines = extract_visible_text("<table>" + "<tr><td rowspan=0>@" * 3_000).splitlines()
    assert len(lines) == 3_000 and max(map(len, lines)) < 500


def test_query_preserves_all_visible_characters_in_sample(spark, sample):
    pages = pq.read_table(f"{sample}/pages.parquet").to_pylist()
    actual = [
        (row.page_id, "".join(row.text.split()))
        for row in queries.page_texts(spark, sample).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (page["page_id"], VisibleTextParser(page["html"]).shown) for page in pages
    )


def test_edge_case_rows_and_empty_tables(spark):
    rows = [(None, None, 0), (1, "", 0), (2, "<p>a", 0), (2, "<p>a", None)]
    pages = spark.createDataFrame(rows, "`page.id` long, html string, text long")
    assert to_multiset(extract_text(pages)) == to_multiset(
        [(None, ""), (1, ""), (2, "a"), (2, "a")]
    )
    assert extract_text(pages.limit(0)).count() == 0
    assert to_multiset(
        extract_text(spark.sql("SELECT string(x'61ff') AS html"))
    ) == to_multiset([("a\ufffd",)])
