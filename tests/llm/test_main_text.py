"""Test main text extraction on synthetic HTML pages with various layouts."""

import math
import random
import re
from collections import defaultdict
from itertools import chain, product
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from baitwise.llm.html_blocks import parse_blocks
from baitwise.llm.main_text import (
    TagPath,
    extract_main_text,
    main_text,
    build_tag_paths,
)
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

LONG_PARAGRAPH = (
    "The river rose overnight, and by morning, the lower town was cut off. " * 4
    + "It fell."
)
BODY_HTML = f"<p>{LONG_PARAGRAPH}</p><h2>Then</h2><ul><li>boats<li>bread</ul><p>Short</p><p>{LONG_PARAGRAPH}</p>"
ARTICLE_TEXT = "\n\n".join(
    ["Flood", LONG_PARAGRAPH, "Then", "boats", "bread", "Short", LONG_PARAGRAPH]
)
MENU_HTML = "<ul>" + "<li><a href='/'>Some section</a></li>" * 12 + "</ul>"
READER_COMMENT = "I was there, and it was not like that at all. Really, it was worse."
LAYOUTS = {
    "semantic": (
        f"<header><h1>Gazette</h1></header><nav>{MENU_HTML}</nav><main><article>"
        f"<header><h1>Flood</h1></header><div class='entry'>{BODY_HTML}<div class='ad-slot'>Buy!</div>"
        f"</div><form><p>Write to us, please.</p></form><footer>Filed today.</footer></article>"
        f"<section id='comments'><article><p>{LONG_PARAGRAPH * 9}</p></article></section></main>"
        f"<aside><p>{LONG_PARAGRAPH}</p></aside>"
    ),
    "named divs": (
        f"<div class='page has-sidebar'><div id='cookieNotice'><p>{LONG_PARAGRAPH}</p></div>"
        f"<div class='post'><h1>Flood</h1><div class='text'>{BODY_HTML}</div></div>"
        f"<div class='sidebar'><p>{LONG_PARAGRAPH}</p></div><div class='comment'><p>{LONG_PARAGRAPH}</p></div></div>"
    ),
    "meaningless names": (
        f"<div class='a'>{MENU_HTML}</div><div class='b'><h1>Flood</h1>{BODY_HTML}</div><div class='c'>"
        + f"<div><b>Reader</b><p>{READER_COMMENT}</p></div>" * 30
        + "</div><div class='d'><p>All rights reserved, 2024.</p></div>"
    ),
    "table in a form": (
        f"<form><table><tr><td class='l'>{MENU_HTML}<td class='r'><h1>Flood</h1>{BODY_HTML}</table></form>"
    ),
    "nameless divs": (
        f"<div><div>{MENU_HTML}</div><div><p>{READER_COMMENT}</p></div><h1>Flood</h1><div>{BODY_HTML}</div>"
        f"<div><h2>More</h2><p>{READER_COMMENT}</p></div><div>Printed today.</div></div>"
    ),
    "nameless table": (
        f"<table><tr><td>Gazette<tr><td>{MENU_HTML}<td><h1>Flood</h1>{BODY_HTML}<td><p>{READER_COMMENT}</p>"
        "<tr><td>All rights reserved, 2024.</table>"
    ),
    "bare": f"<title>Gazette</title>{MENU_HTML}<h1>Flood</h1>{BODY_HTML}<div>Printed today.</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<form><div class='menu'>{MENU_HTML}</div><div class='x'>{BODY_HTML}</div><footer>Bye.</footer>",
        f"<div class='content-sidebar-wrap'><article>{BODY_HTML}</article><aside>{READER_COMMENT}</aside></div>",
        f"<article class='post comments-open'>{BODY_HTML}<p aria-hidden='true'>{READER_COMMENT}</article>",
        f"<div class='x'>{BODY_HTML}</div><article><h3><a href='/'>Next</a></h3><p>{READER_COMMENT}</article>",
        f"<div role='main'>{BODY_HTML}</div><div class='about'><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</div>",
        f"<div class='col1'>{BODY_HTML}</div><div class='col2'><p>{READER_COMMENT}</div>",
        f"<article>{BODY_HTML}<section>{f'<article><p>{LONG_PARAGRAPH}</article>' * 2}</section></article>",
        f"<article>{BODY_HTML}{f'<div><b>Reader</b><p>{LONG_PARAGRAPH}</div>' * 3}</article>",
        f"<article>{BODY_HTML}{f'<div class=a><div class=b>Reader</div><p>{LONG_PARAGRAPH}</div>' * 3}</article>",
    ],
    ids="form wrapper state teaser role columns nested bylines named-bylines".split(),
)
def test_extracts_article_without_headline_from_misleading_markup(page):
    assert main_text(page) == ARTICLE_TEXT.removeprefix("Flood\n\n")


@pytest.mark.parametrize("opening", ["<h2>Day one</h2>", "<p class='lead'>Day one</p>"])
def test_repeated_sections_are_not_classified_as_comments(opening):
    page = f"<article><p>{LONG_PARAGRAPH}</p>{f'<section>{opening}<p>{LONG_PARAGRAPH}</section>' * 3}</article>"
    assert main_text(page) == "\n\n".join(
        [LONG_PARAGRAPH, *["Day one", LONG_PARAGRAPH] * 3]
    )


@pytest.mark.parametrize(
    "page",
    [
        "<div class='page fixed-header'><main><article><h1>Flood</h1>{}</article></main></div>",
        "<div class='sticky-header'><h1>Flood</h1>{}</div>",
        "<div class='big-header'><main><h1>Flood</h1>{}</main></div>",
        "<div class='post comments-enabled'><h2>Flood</h2>{}</div>",
        "<h1>Flood</h1><article class='post topic-social'>{}</article>",
        "<h1>Flood</h1><article class='ad-free'>{}</article>",
        "<h1>Flood</h1><article class='sponsored'>{}</article>",
        "<article><h1>Flood</h1><div class='entry-content share-enabled'>{}</div></article>",
        "<div><h1>Flood</h1><div class='social-history'>{}</div></div>",
        "<news-page><h1>Flood</h1>{}<cookie-notice>We use cookies.</cookie-notice></news-page>",
        "<div><div class='page-header'><h1>Flood</h1></div>{}</div>",
        "<div><div class='post-header'><h1>Flood</h1></div><div class='x'>{}</div></div>",
        "<div class='elementor-widget'><h1>Flood</h1></div><div class='elementor-widget'>{}</div>",
        "<main><h1>Flood</h1><div class='widget'><div class='widget-body'>{}</div></div></main>",
        "<div class='leftside'><h2>Flood</h2>{}</div>",
    ],
)
def test_keeps_article_with_boilerplate_like_class_names(page):
    full_page = f"<nav>{MENU_HTML}</nav>{page.format(BODY_HTML)}<div><p>All rights reserved, 2024.</p></div>"
    assert main_text(full_page) == ARTICLE_TEXT


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
@pytest.mark.parametrize(
    "anchor", ["related-work", "discussion", "side-effects", "social-impact", "menu"]
)
def test_keeps_sections_and_headings_with_boilerplate_like_ids(wrapper, anchor):
    sections = f"<h2 id='{anchor}'>One</h2><section id='{anchor}'><h2>Two</h2><p>Yes.</p></section>"
    page = f"{MENU_HTML}<{wrapper}><h1>Flood</h1>{BODY_HTML}{sections}</{wrapper}>"
    assert main_text(page) == f"{ARTICLE_TEXT}\n\nOne\n\nTwo\n\nYes."


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize(
    ("item", "label"),
    [
        ("<div><b>{}</b><p>{}</p></div>", "Step {}"),
        ("<div class='step'><div class='no'>{}</div><p>{}</p></div>", "{}"),
        (
            "<div class='qa'><div class='q'>{}</div><div class='a'>{}</div></div>",
            "Why {}?",
        ),
        *(
            ("<div><b>{}</b><p>{}</p></div>", label)
            for label in ("Was", "Question", "Step Two")
        ),
        ("<article><h2>{}</h2><p>{}</p></article>", "Update {}"),
        ("<article><time>{}</time><p>{}</p></article>", "{}:00"),
    ],
)
def test_keeps_any_number_of_steps_answers_and_updates(wrapper, item, label):
    for n_items, text, intro in product(
        [1, 2, 3, 4, 30],
        [LONG_PARAGRAPH, READER_COMMENT],
        [[], [READER_COMMENT], [LONG_PARAGRAPH]],
    ):
        items = [(label.format(number), text) for number in range(n_items)]
        body = "".join(
            [
                *(f"<p>{paragraph}</p>" for paragraph in intro),
                *(item.format(*fields) for fields in items),
            ]
        )
        page = f"{MENU_HTML}<{wrapper}><h1>Flood</h1>{body}</{wrapper}><div>Printed today.</div>"
        assert main_text(page) == "\n\n".join(["Flood", *intro, *chain(*items)])


@pytest.mark.parametrize(
    ("page", "label", "text"),
    [
        ("<article>{}{}</article>", "Reader", LONG_PARAGRAPH),
        ("<article>{}<section>{}</section></article>", "ann_b says:", LONG_PARAGRAPH),
        ("<article>{}{}</article>", "Ann Lee", READER_COMMENT),
        ("<article>{}<div><h3>2 Comments</h3>{}</div></article>", "x1", LONG_PARAGRAPH),
        ("<article>{}</article>{}", "x1", LONG_PARAGRAPH),
        (
            "<div><div class='b'>{}</div><div class='c'>{}</div></div>",
            "x1",
            READER_COMMENT,
        ),
        ("<div class='b'>{}</div><div class='c'>{}</div>", "x1", LONG_PARAGRAPH),
    ],
    ids=range(7),
)
def test_removes_any_number_of_comments_without_class_hints(page, label, text):
    for n_comments in (1, 2, 3, 30):
        comments = f"<div><b>{label}</b><p>{text}</p></div>" * n_comments
        assert (
            main_text(page.format(f"<h1>Flood</h1>{BODY_HTML}", comments))
            == ARTICLE_TEXT
        )


@pytest.mark.parametrize("page", ["<article>{}{}</article>", "<div>{}</div>{}"])
@pytest.mark.parametrize("opening", ["<div id='comments'>", "<aside>", "<footer>"])
def test_extracts_short_article_regardless_of_trailing_boilerplate_size(page, opening):
    for n_blocks in (1, 30, 3000):
        boilerplate = opening + f"<p>{LONG_PARAGRAPH}</p>" * n_blocks
        assert main_text(page.format("<h1>Flood</h1><p>It fell.</p>", boilerplate)) == (
            "Flood\n\nIt fell."
        )


def test_keeps_text_with_numbered_test_ids_and_inline_links():
    texts = [LONG_PARAGRAPH, "<a href='/a'>Ann</a> and <a href='/b'>Bo</a>", "Short"]
    body = "".join(
        f"<div data-testid='part-{index}'>{text}</div>"
        for index, text in enumerate(texts)
    )
    assert (
        main_text(f"{MENU_HTML}<div>{body}</div>")
        == f"{LONG_PARAGRAPH}\n\nAnn and Bo\n\nShort"
    )


def test_keeps_untitled_live_blog_entries_inside_container():
    page = f"<article><h1>Flood</h1><div class='x'>{f'<article><p>{LONG_PARAGRAPH}</article>' * 3}</div>"
    assert main_text(page) == "\n\n".join(["Flood", *[LONG_PARAGRAPH] * 3])


def test_titled_container_with_ambiguous_id_is_classified_by_ratios():
    discussion = (
        f"<div id='discussion'><h2>Discussion</h2><p>{READER_COMMENT}</p></div>"
    )
    links = f"<section id='related'><h2>Related</h2>{MENU_HTML}</section>"
    page = f"<article><h1>Flood</h1>{BODY_HTML}{discussion}{links}</article>"
    assert main_text(page) == f"{ARTICLE_TEXT}\n\nDiscussion\n\n{READER_COMMENT}"


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize(
    "inset",
    [
        "<div class='scroll'><table><tr><th>One<th>Two</table></div>",
        "<div class='needs'><h2>One</h2><ul><li>Two</ul></div>",
        "<div class='code'><div>One</div><pre><span class='comment'>Two</span></pre></div>",
        "<span class='x'>One</span><hr><span class='y'>Two</span>",
    ],
    ids="table list code spans".split(),
)
def test_keeps_short_nested_content_at_end_of_article(wrapper, inset):
    page = f"{MENU_HTML}<{wrapper}><h1>Flood</h1>{BODY_HTML}{inset}</{wrapper}><div>Printed today.</div>"
    assert main_text(page) == f"{ARTICLE_TEXT}\n\nOne\n\nTwo"


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize(
    "furniture",
    [
        "<span class='advert'>Buy now, save more!</span>",
        "<ins class='adsbygoogle'>Buy now, save more!</ins>",
        f"<div class='x'><small>Advertisement</small><p>{READER_COMMENT}</p></div>",
        f"<div class='newsletter-cta'><h3>Stay informed</h3><p>{READER_COMMENT}</p></div>",
        f"<h2>Related stories</h2>{MENU_HTML}",
        f"<div class='x'><h3>Read more</h3>{MENU_HTML}</div>",
        f"<h2>2 Comments</h2><p>{READER_COMMENT}</p><h3>Ann</h3><p>{LONG_PARAGRAPH}</p>",
        f"<div><h2>2 thoughts on “Flood”</h2><ol><li><p>{READER_COMMENT}<li><p>{LONG_PARAGRAPH}</ol></div>",
        f"<div aria-label='Advertisement'><p>{READER_COMMENT}</p></div>",
        f"<div data-ad-slot='3'><p>{READER_COMMENT}</p></div>",
        f"<div id='x1' data-testid='comments'><p>{READER_COMMENT}</p></div>",
        f"<div class='cookiebar'><p>{READER_COMMENT}</p></div><div class='ad_300x250'>{READER_COMMENT}</div>",
        "<p>Advertisement</p>",
        "<p><a href='/a'>« Previous</a> | <a href='/b'>Next »</a></p>",
        f"<div><h2>You may also like</h2><h3><a href='/'>Drought</a></h3><p>{READER_COMMENT}</p></div>",
        "<div><label for='e'>Your address</label><input id='e'></div>",
        "<fieldset><legend>Was this helpful?</legend><input type='radio'>Yes</fieldset>",
        "<span class='sr-only'>End of the story</span>",
    ],
    ids=(
        "span ins label newsletter links boxed-links thread boxed-thread aria slot test-id "
        "compounds bare-label bar teaser field fieldset spoken"
    ).split(),
)
def test_removes_boilerplate_inside_article_and_keeps_following_text(
    wrapper, furniture
):
    page_prefix = f"{MENU_HTML}<{wrapper}><h1>Flood</h1>{BODY_HTML}{furniture}"
    assert main_text(page_prefix) == ARTICLE_TEXT
    assert (
        main_text(f"{page_prefix}<h2>Later</h2><p>{LONG_PARAGRAPH}")
        == f"{ARTICLE_TEXT}\n\nLater\n\n{LONG_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "heading", ["Comments", "5 responses to floods", "Advertisement"]
)
def test_keeps_section_with_boilerplate_like_heading(heading):
    page = f"<article><h1>Flood</h1>{BODY_HTML}<h2>{heading}</h2><p>{READER_COMMENT}</p></article>"
    assert main_text(page) == f"{ARTICLE_TEXT}\n\n{heading}\n\n{READER_COMMENT}"


def test_keeps_heading_followed_by_links_and_prose():
    page = f"<article><h1>Flood</h1>{BODY_HTML}<h2>Sources</h2>{MENU_HTML}<p>{READER_COMMENT}</p></article>"
    assert main_text(page) == f"{ARTICLE_TEXT}\n\nSources\n\n{READER_COMMENT}"


@pytest.mark.parametrize(
    "opening", ["<aside>", "<footer>", "<div class='cookie-notice'>"]
)
def test_boilerplate_only_page_returns_empty_text(opening):
    assert main_text(f"{MENU_HTML}{opening}<p>{LONG_PARAGRAPH}") == ""


def test_ratios_match_naive_tree_traversal():
    rng = random.Random(0)

    def make_tree(depth):
        if not depth or rng.random() < 0.3:
            return f"<p>{LONG_PARAGRAPH[: rng.randrange(1, 99)].strip()}<a href='/'>{'x' * depth}</a></p>"
        inner = "".join(make_tree(depth - 1) for _ in range(3))
        return f"<div class='{rng.choice('xy')}'>{inner}</div>"

    def walk(node, path):
        nodes[path].append(node)
        for child in node if node.tag != "p" else ():
            yield from walk(child, (*path, child.get("class", "p")))
        yield from [path] * (node.tag == "p")

    def compute_fused_score(path):
        text = "".join(node.text for node in nodes[path])
        n_punctuation = len(re.findall("[.,]", text))
        return math.sqrt(
            len(text) / len(nodes[path[:-1]]) * (1 + n_punctuation / len(nodes[path]))
        )

    page = f"<body>{make_tree(4)}{make_tree(4)}{make_tree(4)}</body>"
    nodes = defaultdict(list)
    expected = list(
        map(compute_fused_score, list(walk(ElementTree.fromstring(page), ())))
    )
    elements, blocks = parse_blocks(page)
    path_by_element = build_tag_paths(elements, blocks)
    assert len(set(expected)) > 10
    assert [path_by_element[block.element].fused for block in blocks] == pytest.approx(
        expected
    )


def test_markup_hints_alone_are_insufficient(monkeypatch):
    monkeypatch.setattr(TagPath, "fused", 1.0)
    failed_layouts = {
        name for name, page in LAYOUTS.items() if main_text(page) != ARTICLE_TEXT
    }
    assert failed_layouts >= {
        "meaningless names",
        "nameless divs",
        "nameless table",
        "bare",
    }


def test_high_ratios_override_markup_hints():
    for opening in ("<aside>", "<div class='sidebar'>", "<div id='comments'>"):
        assert (
            main_text(f"<div>x</div>{opening}<p>{LONG_PARAGRAPH * 9}")
            == LONG_PARAGRAPH * 9
        )


def test_keeps_all_paths_with_tied_scores():
    page = f"<div class='x'><p>{LONG_PARAGRAPH}</div><div class='y'><p>{LONG_PARAGRAPH}</div><div class='z'>Bye.</div>"
    assert main_text(page) == f"{LONG_PARAGRAPH}\n\n{LONG_PARAGRAPH}"


def test_ratios_select_content_without_markup_hints():
    keywords = "<p>cheap boats fast</p>" * 3
    page = f"<div class='x'>{keywords}</div><div class='y'><p>{LONG_PARAGRAPH}</p><p>End</p></div>"
    assert main_text(page) == f"{LONG_PARAGRAPH}\n\nEnd"


@pytest.mark.parametrize(
    "block",
    ["<div>{}</div>", "<div><p>{}</p></div>", "<section><p>{}</section>", "{}<br><br>"],
)
def test_keeps_short_paragraphs_regardless_of_wrapper(block):
    texts = [LONG_PARAGRAPH, "Short", LONG_PARAGRAPH]
    page = f"{MENU_HTML}<div class='x'>{''.join(map(block.format, texts))}</div><div>Bye.</div>"
    assert main_text(page) == "\n\n".join(texts)


@pytest.mark.parametrize(
    ("inner", "text"),
    [
        ("<p> a\n\t<b>b</b>c<br>d&nbsp; e </p>", "a bc d e"),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#x1F600; &copy", "<p> &amp; é😀 ©"),
        (
            "<p><b>one<br><p>two</i></div><h2>three</h3>four",
            "one\n\ntwo\n\nthree\n\nfour",
        ),
        ("one<br> <br>two<hr>three", "one\n\ntwo\n\nthree"),
        ("<p>a<script>x = '</p><p>no'</script><style>p{}</style><!-- <p>no -->b", "ab"),
        (
            "<p>a<svg><title>no</title><g>no</g></svg>b<p hidden>no<p style='display: none'>no",
            "ab",
        ),
        ("<p>same</p><p>same</p><p> </p>", "same\n\nsame"),
        (f"<p>&#{'0' * 5000}65; &#{'9' * 5000};", "A �"),
        (
            "<p>a<script src=//cdn.example/lib/>no('<script>')</script>b<a href=/x/>c</a>",
            "abc",
        ),
        ("<p>a<script src='x'/>b<script src='y'/>no</script>c<style/>d", "abcd"),
        (
            "<p>a <math><mi>x</mi><annotation>no</annotation></math> <my-b>b</my-b> c",
            "a x b c",
        ),
    ],
    ids=range(11),
)
def test_markup_within_the_article(inner, text):
    assert (
        main_text(f"<div class='ad'>{LONG_PARAGRAPH}</div><article>{inner}</article>")
        == text
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> </div> <h1> </h2> <svg> </svg> <b> </b>".split()
        )
        | st.sampled_from(
            ["<a href>", "<div class>", "<article>", "<![", "<!--", "<", "&#", "x, "]
        )
    )
)
def test_malformed_html_produces_whitespace_normalized_blocks(fragments):
    blocks = main_text("".join(fragments)).split("\n\n")
    assert all(block == " ".join(block.split()) for block in blocks)


def test_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav><footer>Bye.</footer>", ""),
        *[("plain text", "plain text")] * 2,
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>Again." * 20_000, "\n\n".join(["Again."] * 20_000)),
    ]
    pages = make_df(
        spark, [(None, html) for html, _ in cases], "url string, html string"
    )
    assert_same_rows(
        extract_main_text(with_conflicting_columns(pages, "text")).select(
            "html", "text"
        ),
        cases,
    )
    in_place = extract_main_text(pages.selectExpr("html AS text"), html="text")
    assert_same_rows(in_place, [(text,) for _, text in cases])
    assert extract_main_text(pages.limit(0)).count() == 0
