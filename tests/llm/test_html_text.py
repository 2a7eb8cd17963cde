"""Tests for HTML-to-text rendering. All pages, including the malformed ones, are synthetic."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.html_text import render_page, render_pages
from tests.comparison import rows_of
from tests.llm.corpus import documents

LAYOUTS = {
    "blocks": (
        "<h1>A</h1><p> b \n <b>c </b> d<br>e</p><div>f</div><div><div>g</div></div>h",
        "A\n\nb c d\ne\n\nf\ng\nh",
    ),
    "inline": (
        "un<i>broken</i>&nbsp;&amp;&#233;&bogus; 1 < 2",
        "unbroken &é&bogus; 1 < 2",
    ),
    "implied paragraph ends": ("<p><b>a<p>b<div>c</div>d</p>e", "a\n\nb\n\nc\nd\n\ne"),
    "implied head end": ("<head><title>t</title><meta x>a</body></html>b", "ab"),
    "lists": (
        "<ol start=9><li>a<ul><li>b<li>c<br>d</ul><li>e</ol>f",
        "9. a\n   * b\n   * c\n     d\n10. e\n\nf",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>",
        "a\n  b\nc\n\n  d",
    ),
    "preformatted": ("a<pre>\n b  c\n\n  <b>d</b></pre>", "a\n\n b  c\n\n  d"),
    "implied rows": (
        "<table><th>fuel<th>price<tr><td>diesel<td>1.9</table>a",
        "fuel    price\ndiesel  1.9\n\na",
    ),
    "spans": (
        "<table><caption>t</caption><tr><td rowspan=2>a<td>b<br>bb<td>c<tr><td colspan=2>d<tr><td><td><td>e</table>",
        "t\na  b   c\n   bb\n   d\n       e",
    ),
    "nested table": (
        "<table>x<td>a<td><table><td>b<tr><td>c</table><td>d</table>",
        "x\na  b  d\n   c",
    ),
    "raw text": (
        '<script>a="</p><p>x"</SCRIPT><style>p{}</style><!-- <p>y --><p title="a>b">z',
        "z",
    ),
    "hidden": (
        '<p hidden>a<p>b<span style="x:y; DISPLAY: none">c<b>d</b></span><template><p>e</template>',
        "b",
    ),
    "visibility": (
        '<div style="visibility:hidden">a<b style="visibility:visible">b</b><i>c</i></div>',
        "b",
    ),
    "style sheet": (
        "<p class='x y'>a<p id=z>b<p class=w>c<style>@media print{.w{display:none}} .y, #z{display:none}</style>",
        "c",
    ),
    "compound selectors": (
        "<style>p.x.y, [data-state='off'], i#z{display:none}</style>"
        "<p class='y x'>a<p class=x>b<b data-state=off>c</b><b data-state=on id=z>d</b>",
        "bd",
    ),
    "ancestors": (
        "<style>.x b, nav > i{display:none}</style><div class=x><u><b>a</b></u></div><nav><i>b</i><b><i>c</i></b></nav>",
        "c",
    ),
    "cascade": (
        "<style>#z{display:block} .y{display:block} .x{display:none} .w{display:none !important}</style>"
        "<div id=z class=x>a</div><div class='x y'>b</div><div class=w style='display:block'>c</div>"
        "<div class=x style='display:block'>d</div>",
        "a\nd",
    ),
    "conditional rules": (
        "<style media=print>p{display:none}</style><style>p:hover, p::after, :is(a, p, b){display:none}</style><p>a",
        "a",
    ),
    "transparent": (
        '<b style="opacity:0.0">a<i style="opacity:1">b</i></b><b style="opacity:.05">c</b>',
        "c",
    ),
    "form fields": (
        "a<input value='b &amp; c'><input type=hidden value=d><input placeholder=e>",
        "a b & c e",
    ),
    "numerals": (
        "<ol type=A start=26><li>a<li>b</ol><ol type=i reversed><li>c<li>d<li value=1949>e</ol>",
        "Z. a\nAA. b\n\niii. c\nii. d\nmcmxlix. e",
    ),
    "aligned cells": (
        "<style>.n{text-align:right}</style><table><tr><td>litres<td>grade<tr align=center><td class=n>40<td>e</table>",
        "litres  grade\n    40    e",
    ),
    "folded": (
        "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>",
        "a\nc",
    ),
    "changed display": (
        '<div style="display:inline">a</div>b<span style="display:block">c</span>',
        "ab\nc",
    ),
    "rules for screens": (
        "<style>@media screen{.x{display:none} @media print{.y{display:none}}} .z{display:none}</style>"
        "<p class=x>a<p class=y>b<p class=z>c",
        "b",
    ),
    "class of the root": (
        "<html class=js><style>.js .x{display:none}</style><p class=x>a<p>b",
        "b",
    ),
    "drawing": (
        "<svg>a<defs><text>b</text></defs><g><text>c<tspan>d</tspan></text></g></svg>e",
        "cd\ne",
    ),
    "span to the end of the group": (
        "<table><tbody><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d<tbody><tr><td>e<td>f</table>",
        "a  b\n   c\n   d\ne  f",
    ),
    "wide cell": (
        f"<table><tr><td>{'a' * 61}<td>b<tr><td>c<td>d</table>",
        f"{'a' * 61}  b\n{'c':63}d",
    ),
    "wrapped cell": (
        f"<table><tr><td>{'a' * 399} b<td>c<tr><td><td>d</table>",
        f"{'a' * 399}  c\nb\n{'':401}d",
    ),
    "cut off": ("a<b class='x", "a"),
}
TAGS = "p div b li ul ol table tr td th tbody caption pre h1 dd br select option body".split()


@pytest.mark.parametrize("name", LAYOUTS)
def test_layout(name):
    html, expected = LAYOUTS[name]
    assert render_page(html)[1] == expected


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "", "/")]),
        max_size=40,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    words = [f"w{i}" for i in range(len(tags))]
    rendered = render_page("".join(f"{tag} {word} " for tag, word in zip(tags, words)))[
        1
    ].split()
    assert sorted(word for word in rendered if word.startswith("w")) == sorted(words)


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "</i>", "<a ", "&#1", "9"]
)
def test_pathological_pages_are_not_truncated(opening):
    assert render_page("&#" + opening * 20_000 + ">end")[1].endswith("end")


@pytest.mark.parametrize("depth", [149, 5000])
def test_visibility_and_table_layout_apply_when_deeply_nested(depth):
    assert (
        render_page("<div>" * depth + "<div hidden><p>secret</p></div>shown")[1]
        == "shown"
    )
    assert (
        render_page("<font>" * depth + "<table><tr><td>a<td>b<tr><td>c<td>d</table>")[1]
        == "a  b\nc  d"
    )


def test_span_only_columns_have_zero_width():
    html = "<table><tr>" + "<td colspan=1000 rowspan=999>a" * 20 + "<tr><td>b" * 900
    assert len(render_page(html)[1]) < 10 * len(html)


VISIBILITY_ATTRIBUTES = [
    "",
    "hidden",
    "class=gone",
    *(f"style='visibility:{value}'" for value in ("hidden", "visible")),
]
TREES = st.recursive(
    st.sampled_from(["a", "b", "c"]),
    lambda trees: st.tuples(
        st.sampled_from(["div", "span", "b"]),
        st.sampled_from(VISIBILITY_ATTRIBUTES),
        st.lists(trees),
    ),
)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(TREES)
def test_rendered_lines_match_reference_tree_traversal(tree):
    def to_html(node) -> str:
        return (
            node
            if isinstance(node, str)
            else f"<{node[0]} {node[1]}>{''.join(map(to_html, node[2]))}</{node[0]}>"
        )

    def get_visible_text(node, visible: bool) -> str:
        if isinstance(node, str):
            return node * visible
        tag, attribute, children = node
        if attribute in ("hidden", "class=gone"):
            return ""
        inner = "".join(
            get_visible_text(child, "visible" in attribute if attribute else visible)
            for child in children
        )
        return f"\n{inner}\n" if tag == "div" else inner

    assert render_page("<style>.gone{display:none}</style>" + to_html(tree))[
        1
    ] == "\n".join(get_visible_text(tree, True).split())


def test_long_selector_on_deep_tree_does_not_backtrack():
    assert (
        render_page(
            f"<style>p {'div ' * 60}{{display:none}}</style>{'<div>' * 140}end"
        )[1]
        == "end"
    )


def test_handles_nulls_duplicates_and_empty_input(spark):
    schema = "page_id bigint, html string, text int"
    rows = [
        (1, "<title> A &amp; B </title>x", 0),
        (2, "", 0),
        (2, "", 0),
        (None, None, 0),
    ]
    actual = rows_of(
        render_pages(documents(spark, rows, schema)), "page_id", "title", "text"
    )
    assert actual == [
        (1, "A & B", "x"),
        (2, None, ""),
        (2, None, ""),
        (None, None, None),
    ]
    assert render_pages(documents(spark, [], schema)).count() == 0


def test_large_rowspan_preserves_column_alignment():
    _, text = render_page(
        "<table><tr><td rowspan=1500>a<td>b"
        + "<tr><td>c" * 1499
        + "<tr><td>d<td>e</table>"
    )
    assert text.split("\n") == ["a  b", *["   c"] * 1499, "d  e"]


@pytest.mark.parametrize(
    ("stated", "spanned"), [(150, 150), (1000, 1000), (5000, 1000)]
)
def test_colspan_is_capped_at_html_limit(stated, spanned):
    _, text = render_page(
        f"<table><tr><td colspan={stated}>a<td>b<tr>{'<td>c' * spanned}<td>d</table>"
    )
    first_row, second_row = text.split("\n")
    assert first_row.index("b") == second_row.index("d")
