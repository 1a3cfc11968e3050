"""Visible text: layout, implied tags and hidden parts."""

import re
import time

import pytest

from modelyard.llm.html_text import extract, page_texts, visible_text

CASES = {
    "<title>no</title><p>One  two\n three<p>Four": "One two three\n\nFour",
    "<div>a<div>b</div>c</div><b>d</b> <i>e</i>f": "a\nb\nc\nd ef",
    "<ul><li>a<li>b<ol start=3><li>c<li>d</ol><li>e</ul>f": "- a\n- b\n  3. c\n  4. d\n- e\n\nf",
    "x<br>y<br><br>z<br></p>": "x\ny\n\nz",
    "<dl><dt>t<dd>d<dt>u</dl>": "t\n  d\nu",
    "a<script>if (1<2) '</p>'</script><style>b</style><!-- <p>c --> d": "a d",
    "<p hidden>a</p><p style='color:red;display: none'>b<p>c<div STYLE=\"visibility:hidden\">d<p>e</div>f": "c\n\nf",
    "<table><tr><th>name<th>n<tr><td>long name<td>1<tr><td colspan=2>both</table>after":
        "name       n\nlong name  1\nboth\n\nafter",
    "<table><tr><td rowspan=2>a<td>b<tr><td>c</table>": "a  b\n   c",
    "<table><tr><td>x<table><tr><td>1<td>2</table><td>y</table>": "x     y\n\n1  2",
    "<pre>a\n  b &lt;</pre>c": "a\n  b <\n\nc",
    "&copy; &amp;amp; &eacute; 1 < 2 <3": "© &amp; é 1 < 2 <3",
    "<a title='x > y'>link</a><img alt='no'><input value=no>": "link",
    "</p></div></table><td>cell</td> text": "cell text",
    # attributes count by name, and inline styles as a browser reads them
    "<p title='The hidden truth'>a<p data-style='display:none'>b<p class='hidden lg:flex'>c<p HIDDEN=''>d": "a\n\nb\n\nc",
    "<p style='display:none;display:block'>a<p style='display:none !important;display:block'>b<p hidden style='display:block'>c":
        "a\n\nc",
    "<p style='/*display:none*/color:red'>a<p style='display&#58;none'>b": "a",
    "<div style='visibility:hidden'>a <b style='visibility:visible'>b</b> c</div>d": "b\nd",
    "<div style='display:none'>a <b style='display:block;visibility:visible'>b</b></div>c": "c",
    "<ol><li style='visibility:hidden'>a<li>b</ol>": "2. b",
    # what a page just opened shows
    "in <select><option>a<option selected>b<option>c</select> now": "in b now",
    "<select><option disabled>a<option>b</select><select><option selected hidden>pick<option>c</select>": "bpick",
    "x<select multiple><option>a<option>b</select>": "xa\nb",
    "<select><option>a<input>b": "ab",
    "<details>no<summary>more</summary>text<summary>no</summary></details>a": "more\na",
    "<details open><summary>more</summary>text</details>a": "more\ntext\na",
    "<dialog>a</dialog><dialog open>b</dialog><div popover>c</div>": "b",
    "a<svg viewBox='0 0 9 9'>no<title>no</title><defs><text>no</text></defs><path d='M0'/><text>b<tspan>c</tspan></text>"
    "<text>d</text></svg>e": "a bc d e",
    "<svg><g>no<foreignObject><p>a</p></foreignObject></g></svg><svg/>b<svg><path><p>c": "a\n\nb\n\nc",
    # tags that never end take the rest, quotes outside values do not matter
    "a<b title='x>y": "a", "a <i \">b</i> <i x=\"y'>\">c": "a b c", "a<!-->b<!-- -- > -->c": "abc", "<pre>\n a</pre>": " a",
    "": "", " \n ": "", "<p>": "", "<": "<", "<!-- open": "",
}


@pytest.mark.parametrize("page", CASES)
def test_layout(page):
    assert visible_text(page) == CASES[page]


def test_long_and_deep_pages():
    assert visible_text("<div>" * 50_000 + "deep") == "deep"
    assert len(visible_text("<p>word " * 100_000).split()) == 100_000
    assert visible_text("<" * 50_000).startswith("<<<")
    assert visible_text(None) == ""


def test_cells_line_up_at_any_width():
    for size in (39, 41, 120):
        lines = visible_text(f"<table><tr><td>{'x' * size}<td>b<tr><td>a<td>c</table>").split("\n")
        assert lines == ["x" * size + "  b", "a".ljust(size) + "  c"]
    lines = visible_text(f"<table><tr><td>{'x' * 500}<td>b<td>e<tr><td>a<td>c<td>d</table>").split("\n")
    assert lines == ["x" * 500, "   b  e", "a  c  d"]
    assert visible_text("<table><tr><td rowspan=3>a<td>b<tr><td rowspan=2>c<tr><td>d<tr><td>e") == "a  b\n   c\n      d\ne"


@pytest.mark.parametrize("part", ["<td>x", "<a title=\"", "<a \"", "<tr><td colspan=999 rowspan=999>x<td>y", "<td>x<br>", "<p><table><td><div>",
                                  "<div><li>x", "<blockquote>x", "<select><option>x", "<details>", "<!", "<!--", "</b>", "<svg><text>x"])
def test_odd_pages_take_linear_time(part):
    """Forty times the markup may take no more than two hundred times as long; a quadratic step takes 1,600."""
    def seconds(times):
        page = "<table><tr>" + part * times
        started = time.process_time()
        visible_text(page)
        return time.process_time() - started
    small = min(seconds(1_000) for _ in range(3))
    assert seconds(40_000) < 200 * max(small, 0.002)


def test_pages(spark, odd_dir):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    got = page_texts(spark, odd_dir)
    assert got.columns == ["page_id", "url", "text"]
    rows = got.collect()
    assert len(rows) == len(pages)
    for r in rows:
        page = re.sub(r"(?s)<head.*?</head>|<script.*?</script>|<!--.*?-->", "", pages[r.page_id] or "")
        plain = re.sub(r"<[^>]*>", " ", page)
        for old, new in (("&lt;", "<"), ("&gt;", ">"), ("&copy;", "©"), ("&middot;", "·"), ("&quot;", '"'), ("&#x27;", "'"), ("&amp;", "&")):
            plain = plain.replace(old, new)
        squeezed = re.sub(r"\s|(?m:^ *- )", "", r.text)
        assert squeezed == re.sub(r"\s", "", plain)
    assert extract(spark.createDataFrame([], "html string, text int")).columns == ["text"]
