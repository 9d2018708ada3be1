"""Main text of pages, made up for these tests, whose marks mislead or whose tags are broken."""

from __future__ import annotations

import time

import pytest

from keyfold.llm.main_text import main_text

LINE = "This is an ordinary sentence of some length that tells a story about things. " * 2
TEXT = f"<p>{LINE}</p>" * 3
WANT = [LINE.strip()] * 3


@pytest.mark.parametrize("page", [
    '<article class="recipe chocolate-cookies">{}</article>', '<article class="post tag-privacy-notice">{}</article>',
    '<div class="post category-cookies">{}</div>', '<body><a name="top">{}</body>', "<body><a href='/'>Home{}</body>",
    "<ul><li><a href=/>Home<li><a href=/about>About</ul>{}", '<div class="cookie-banner"><p>We use cookies on this site.</p></div>{}',
    "<div>{}</div><div class='comment-list'><p>" + LINE + "</p></div>", "<p title='a > b'></p>{}",
])
def test_names_and_open_links_do_not_hide_the_text(page):
    kept = main_text(page.format(TEXT)).split("\n")
    assert kept[-3:] == WANT and kept[:-3] in ([], ["Home"])


def test_names_within_an_article():
    page = f'<article>{TEXT}<section id="related-work"><h2 id="copyright-law">Copyright law</h2>{TEXT}</section></article>'
    assert main_text(page).split("\n") == [*WANT, "Copyright law", *WANT]


def test_short_lines_between_paragraphs_are_text():
    lines = ["No.", "Why not?", "Because.", "Milk", "Two eggs", "Flour", "Salt"]
    page = f"<ul><li><a href=/>Home</a></ul>{TEXT}{''.join(f'<p>{x}</p>' for x in lines[:3])}{TEXT}" \
           f"<ul>{''.join(f'<li>{x}</li>' for x in lines[3:])}</ul>{TEXT}<p><a href=/next>Next</a></p>"
    assert main_text(page).split("\n") == [*WANT, *lines[:3], *WANT, *lines[3:], *WANT]


@pytest.mark.parametrize("part", ['<div class="x ', "<div>", '<a ">', "<div></span>", "</script ", "<!x ", "< ", "<p>a ", "<!-- ", "<p title='"])
def test_broken_pages_take_time_in_proportion_to_their_length(part):
    def seconds(size):
        page = "<script>" * (part == "</script ") + part * (size // len(part))
        start = time.process_time()
        main_text(page)
        return time.process_time() - start

    seconds(1000)
    assert seconds(400_000) < 20 * max(seconds(50_000), 0.01)  # eight times the length; a square would take 64 times as long
