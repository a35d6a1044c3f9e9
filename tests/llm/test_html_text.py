"""Pages as a reader sees them: hidden parts, preformatted text, tables with wide and tall cells, and broken markup."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from graphloom.llm.html_text import visible_text

PIECES = ["<", "<!", "<![", "<!--", "-->", "]>", "<table>", "<tr>", "<td colspan=3 rowspan=2>", "</td>", "</table>", "<pre>", "</pre>", "\n", " x ", "&", "&#",
          "&#x110000;", "<li>", "<ol start=99999999999>", "</ol>", "<p style='visibility:hidden'>", "</p>", "<?", "</", ">", "'", "<script>", "<a href='", "<body>"]


@pytest.mark.parametrize("html, text", [
    ("<p style='backface-visibility:hidden'>a", "a"), ("<p style='color:red; DISPLAY : None'>a</p>b", "b"), ("<p style='display:none;display:block'>a", "a"),
    ("<div style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</div>d", "b\nd"),
    ("<pre><b>def</b> f():\n  <i>return</i>   1\n\nx\n</pre>y", "def f():\n  return   1\n\nx\n\ny"), ("<pre>\na  b</pre>", "a  b"),
    ("a<![foo[b", "a"), ("a<![foo[x>b", "ab"), ("<!--[if IE]>a<![endif]-->b<![endif]-->c ]> d", "bc ]> d"), ("a<!-->b<!-- c > d", "ab"), ("<!doctype html>a", "a"),
    ("<table><tr><td colspan=2>wide<td>c<tr><td>1<td>2<td>3</table>", "wide  c\n1  2  3"),
    ("<table><tr><td colspan=2>much wider<td>c<tr><td>1<td>2<td>3</table>", "much wider  c\n1  2        3"),
    ("<table><tr><td rowspan=2>tall<td>c<td>q<tr><td>1<td>2<tr><td>x<td>y<td>z</table>", "tall  c  q\n      1  2\nx     y  z"),
])
def test_layout(html, text):
    assert visible_text(html) == text


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=25))
def test_broken_markup_never_raises(pieces):
    visible_text("".join(pieces))


@given(st.text(max_size=60))
def test_any_text_is_a_page(text):
    visible_text(text)
