import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basinflow.llm.html_text import (
    extract_main_text,
    extract_page_text,
    find_content_bounds,
)
from basinflow.llm.queries import html_main_text
from tests.llm.support import (
    collect_multiset,
    frame,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

# All test pages are synthetic.
FIRST = generate_text(1, 70)
SECOND = generate_text(2, 50)
ASIDE = generate_text(3, 12)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>So.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Title\n{FIRST}\nSo.\n{SECOND}\nEnd."
LINKS = "<ul>" + f"<li><a href=/a/>{ASIDE}</a>" * 9 + "</ul>"
BOILERPLATE = [
    f"<nav>{LINKS}</nav>",
    f"<aside><article><p>{FIRST}</p></article></aside>",
    f"<footer><p>{FIRST}</footer>",
    f"<div class='box ad-slot'><div>{FIRST}</div>{ASIDE}</div>",
    f'<DIV ID="cookie_notice">{FIRST}</DIV>',
    f"<form><label>Mail</label><input name=a><p>{FIRST}</p><textarea></form></textarea></form>",
    f'<section class="comments"><article><p>{FIRST * 3}</p></article></section>',
    f'<p style="display: none">{FIRST}</p><div hidden>{FIRST}</div>',
    f'<div class="siteFooter">{FIRST}</div><ol id=commentList><li>{FIRST}</ol>',
    f'<p style="VISIBILITY : hidden">{FIRST}</p><h2 id=comments>{ASIDE}</h2>',
    f"<script>if (a < b) write('<p>{FIRST}</p>')</script><style>p > a {{}}</style><!-- <p>{FIRST}</p> -->",
]


def test_content_bounds_span_first_to_last_text_density_peak():
    lengths = [9, 0, 0, 0, 5, 200, 3, 0, 0, 0, 4, 0, 0, 0, 90, 0, 2, 0, 0, 0, 30]
    assert find_content_bounds(lengths, 3, 0.4) == (4, 17)
    assert find_content_bounds(lengths, 3, 0.5) == (4, 7)
    assert find_content_bounds([7, 0, 7], 1, 1) == (0, 3)
    assert (
        find_content_bounds([], 3, 0.4) == find_content_bounds([0, 0], 3, 0.4) == (0, 0)
    )


@pytest.mark.parametrize("furniture", BOILERPLATE, ids=lambda markup: markup[:12])
@pytest.mark.parametrize("holder", ["article", "main", "div"])
def test_removes_boilerplate_at_any_position(holder, furniture):
    body = BODY.replace("<p>So.", f"{furniture}<p>So.")
    assert (
        extract_page_text(
            f"<header><h1>Site</h1></header>{furniture}<{holder}>{body}</{holder}>{furniture}"
        )
        == ARTICLE
    )
    assert extract_page_text(furniture) == ""


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{ASIDE}</div><div>{LINKS}</div><div>{BODY}</div><div>{LINKS}</div><div>{ASIDE}</div>",
        f"<div class=w><div class=x1><p>{ASIDE}</div><div class=x2>{BODY}</div><div class=x3><p>{ASIDE}</div></div>",
        f"<table><tr><td>{LINKS}<td>{BODY}</td><tr><td>{ASIDE}</table>",
        f"<title>{ASIDE}</title><body class=sidebar><div>{ASIDE}</div>{BODY}<div>{ASIDE}</div>",
        f"<main><article><p>{ASIDE}</article><article>{BODY}</article><div><p>{ASIDE}</div></main>",
        f"<form><div class='sidebar-layout'><article>{BODY}</article></div></form>",
        f"<div class='post has-sidebar tag-cookies'><h1>Title</h1><div>{BODY.partition('</h1>')[2]}</div></div>",
        f"<div><div><p>{FIRST}</div></div><div>{BODY}</div><div><article><p>{ASIDE}</article></div>",
        f"<div>{ASIDE}</div><div class=post-header><h1>Title</h1></div><div>{BODY.partition('</h1>')[2]}</div>",
        f"<main><article>{BODY}<article><p>{FIRST}</article></article><div><p>{FIRST}</div></main>",
    ],
    ids=range(10),
)
def test_text_density_finds_article_without_markup_hints(page):
    assert (
        extract_page_text(page)
        == extract_page_text(page.replace("><", ">\n\n  <"))
        == ARTICLE
    )


@pytest.mark.parametrize(
    "comments",
    [
        f"<div class=k><span>reader 7, 3 May</span><p>{FIRST}</p></div>" * 3,
        "<div><h3>Your say</h3><ol>"
        + f"<li><div><b>Ana</b> wrote:</div><p>{FIRST}<p>{SECOND}" * 2
        + "</ol></div>",
        f"<div><p>ana<p>{FIRST}</p><div><p>bo<p>{SECOND}</div></div><div><p>cy<p>{FIRST}</div>",
        f"<section><h2>12 Comments</h2><p>{FIRST * 4}</p></section>",
    ],
    ids=["bylines", "list", "replies", "heading"],
)
@pytest.mark.parametrize("holder", ["main", "div"])
def test_removes_unmarked_comments_even_when_longer_than_article(holder, comments):
    assert (
        extract_page_text(f"<{holder}><div class=x>{BODY}</div>{comments}</{holder}>")
        == ARTICLE
    )


@pytest.mark.parametrize(
    "page",
    [
        "<div><h1>Title</h1><p>{lead}</p>{parts}</div>",
        "<main><div><h1>Title</h1><p>{lead}</p></div><div>{parts}</div></main>",
        "<article><div><h1>Title</h1><p>{lead}</p></div>{parts}</article>",
    ],
)
def test_labelled_sections_are_not_treated_as_comment_thread(page):
    parts = "".join(
        f"<div class=s><b>Step {step}</b><p>{SECOND}</p></div>" for step in range(3)
    )
    expected = "\n".join(
        ["Title", FIRST, *(f"Step {step}\n{SECOND}" for step in range(3))]
    )
    assert extract_page_text(page.format(lead=FIRST, parts=parts)) == expected


@pytest.mark.parametrize(
    "body",
    [
        f"<section><h1>Title</h1><p>{FIRST}<p>{SECOND}</section>",
        f"<h1>Title</h1><div>{FIRST}</div><div>{SECOND}</div>",
    ],
    ids=["sections", "boxes"],
)
def test_trailing_nested_list_is_not_treated_as_comment_thread(body):
    page = f"<main>{body}<section><ul><li>Fruit<ul><li>fig</ul><li>Roots<ul><li>yam</ul></ul></section></main>"
    assert (
        extract_page_text(page) == f"Title\n{FIRST}\n{SECOND}\nFruit\nfig\nRoots\nyam"
    )


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="content-sidebar-wrap"><div class=post>{BODY}</div><div class=sidebar>{FIRST * 3}</div></div>',
        f'<h1>Site</h1><div>{LINKS}</div><div><div class="post comments-open">{BODY}</div></div>',
        f'<div>{ASIDE}</div><article class="post topic-social">{BODY.replace("h1", "h2")}</article>',
        f'<div class=with-widget><div class=widget>{BODY.replace("h1", "h2")}</div></div>',
        f"<form><nav>{LINKS}</nav><div>{BODY}</div><button>Go</button></form>",
        f"<div class=modal><h1>Cookies</h1><p>{SECOND}</div><div>{BODY}</div>",
        f"<main><header><b>Site</b>{LINKS}</header>{BODY}</main>",
        f"<main><header><h1>Title</h1></header>{LINKS}{BODY.partition('</h1>')[2]}</main>",
        f"<article><h1>Title</h1><article><p>{FIRST}<p>So.</article><article><p>{SECOND}</article><article>End.",
        f'<article>{BODY.replace("<p>So.</p>", "<section id=market-share><p>So.</p></section>")}</article>',
        f'<div>{BODY.replace("<p>So.</p>", "<h2><span id=Social_history>So.</span></h2>")}</div>',
        f'<div>{BODY.replace("So.", "So.<span class=share> Share this</span>")}</div>',
        f"<div>{BODY}</div><div><span>reader 7, 3 May</span><p>{FIRST * 2}</p></div>",
    ],
    ids=range(13),
)
def test_text_density_handles_misleading_or_missing_markup_hints(page):
    assert extract_page_text(page) == ARTICLE


def test_short_article_ends_at_container_but_not_at_byline():
    trailing_blocks = f"<div><p>{ASIDE}</p></div><div><p>© {ASIDE}</p></div>"
    assert (
        extract_page_text(f"<div><h1>Title</h1><p>{ASIDE}.</p></div>{trailing_blocks}")
        == f"Title\n{ASIDE}."
    )
    assert (
        extract_page_text(
            f"<div id=a><h1>Title</h1><p>By Ana</div><div id=b><p>{ASIDE}</div>"
        )
        == f"Title\nBy Ana\n{ASIDE}"
    )


def test_random_layouts_match_reference_implementation():
    for rng in map(random.Random, range(300)):
        sizes = [
            [rng.choice([2, 9, 80]) for _ in range(rng.randint(1, 5))]
            for _ in range(rng.randint(1, 7))
        ]
        blocks = [
            [generate_text(rng.random(), size) for size in paragraph_sizes]
            for paragraph_sizes in sizes
        ]
        peak_densities = [
            max(len("".join(block[line : line + 3])) for line in range(len(block)))
            for block in blocks
        ]
        threshold = (
            0.4
            * peak_densities[
                blocks.index(max(blocks, key=lambda block: len("".join(block))))
            ]
        )
        dense_indices = [
            i for i, density in enumerate(peak_densities) if density >= threshold
        ]
        page = "".join(
            f"<div id=n{i}><p>{'<p>'.join(block)}</div>"
            for i, block in enumerate(blocks)
        )
        assert extract_page_text(page).split("\n") == sum(
            blocks[dense_indices[0] : dense_indices[-1] + 1], []
        )


def test_text_density_alone_finds_articles_in_sample_pages(data_dir):
    pages = [page for (page,) in read_rows(data_dir, "pages", "html")]
    stripped_pages = [
        re.sub(r"(</?)(?:nav|article|footer|div)\b[^>]*", r"\1div", page)
        for page in pages
    ]
    assert sum(
        extract_page_text(stripped) == extract_page_text(page)
        for stripped, page in zip(stripped_pages, pages)
    ) >= 0.97 * len(pages)


def test_heading_anchors_and_syntax_highlighting_are_not_boilerplate():
    code_block = (
        "<pre><code>x = 1 <span class='token comment'># why</span></code></pre>"
    )
    page = f"<article>{BODY}<h2 id=market-share>Market share</h2>{code_block}</article>"
    assert extract_page_text(page) == f"{ARTICLE}\nMarket share\nx = 1 # why"


def test_handles_block_elements_entities_and_whitespace():
    page = (
        "<article><header><h1>A &amp;amp; B</h1></header><p title='1 > 0'> un<b>bro</b>ken\n\t text&nbsp;&#x1F600; "
        "<p>1 < 2 &lt;p&gt;<br/>next<ul><li><a href=x>only a link</a><li>item</ul></span></article>"
    )
    assert (
        extract_page_text(page)
        == "A &amp; B\nunbroken text 😀\n1 < 2 <p>\nnext\nonly a link\nitem"
    )


@pytest.mark.parametrize(
    "broken",
    [
        "<div>",
        "</div>",
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "<script ",
        "<b><p>",
        "<!",
    ],
)
def test_malformed_markup_parses_in_linear_time(broken):
    assert extract_page_text("<p>kept</p>" + broken * 50_000) == "kept"


TAGS = "div section article main h1 h2 p li td span pre a form".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "<div><h2> Comments ",
    " ana ",
    f" {FIRST} ",
]


@settings(max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=60))
def test_extracted_words_are_subsequence_of_input_for_any_markup(fragments):
    page = "<h1>Title</h1>" + "".join(fragments)
    words = iter(re.sub("<.*?>", " ", page).split())
    assert all(word in words for word in extract_page_text(page).split())


def test_oversized_numeric_character_reference_does_not_raise():
    assert extract_page_text(f"<p>a&#{'9' * 5000};b &#{'0' * 5000}65;") == "a�b A"


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (3, BODY * 2000, "old"),
        *[(None, "no markup", "old")] * 2,
    ]
    result = extract_main_text(
        with_conflicting_columns(
            frame(spark, rows, "page_id long, html string, text string")
        )
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, "\n".join([ARTICLE] * 2000)),
        *[(None, "no markup")] * 2,
    ]
    assert collect_multiset(result.select("page_id", "text")) == Counter(expected)


def test_query_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    expected = Counter()
    for page_id, url, page in read_rows(data_dir, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "</?(?:p|h1|br)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )
        expected[page_id, url, text, len(text)] += 1
    result = html_main_text(spark, data_dir)
    assert collect_multiset(result) == expected
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("run(") == 1
    )
