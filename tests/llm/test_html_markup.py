"""Page parsing with tags that are broken, unclosed or close themselves."""

import time

import pytest

from lendroll.llm.html_text import parse


def texts(html):
    return [text for _, text in parse(html).blocks]


@pytest.mark.parametrize("html, want", [
    ("<p>a</p><svg/><p>b</p>", ["a", "b"]),
    ("<p>a</p><svg width='1' /><p>b</p><svg><text>no</text></svg><p>c", ["a", "b", "c"]),
    ("<p>a<svg><p>b</p>", ["a", "b"]),
    ("<p>a</p><script src='x'>if (a < b) { '</p>' }</SCRIPT ><p>b</p>", ["a", "b"]),
    ("<p>a</p><script>no end <p>b</p>", ["a"]),
    ("<p class=\"x>a</p><p>b</p>", ["a", "b"]),
    ("<p title='1 > 0'>a</p><p title=\"it's\">b</p>", ["a", "b"]),
    ("<p>1 < 2 &lt; 3 <3</p>", ["1 < 2 < 3 <3"]),
    ("<p>a</p><!-- <p>no</p> --><!doctype html><?x?><p>b</p><!-- no", ["a", "b"]),
    ("<p>a</p><b", ["a"]),
    ("", []),
])
def test_markup_is_never_text(html, want):
    assert texts(html) == want


@pytest.mark.parametrize("piece", ["<a ", "<a \">\"", "<svg>", "<button x='", "<!-", "</", "<p '>", "<a href=\"x>"])
def test_time_grows_with_the_length(piece):
    """Ten megabytes of broken tags take seconds; a search repeated for every tag would take hours."""
    begin = time.monotonic()
    parse("<p>text</p>" + piece * (10_000_000 // len(piece)))
    assert time.monotonic() - begin < 60
