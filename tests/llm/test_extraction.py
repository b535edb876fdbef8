"""Test wrapper induction on synthetic sites with known article text."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import make_df
from tests.llm.texts import sort_rows, make_prose, with_conflicting_columns
from tickloom.llm.dom import parse_page
from tickloom.llm.extraction import extract_main_text
from tickloom.llm.queries import page_texts
from tickloom.llm.tables import PAGES
from tickloom.llm.tree_matching import align_pages, simple_tree_matching
from tickloom.llm.wrappers import extract_articles

NOTICE = make_prose("notice", 45)
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1>{menu}</header><main><article><header><h1>{title}</h1></header>{body}"
        "<aside>{other}</aside><div class='ad-slot'>{other}</div></article>"
        "<section id=comments><article><p>{long}</p></article></section></main><form><p>{other}</form><footer>{other}"
    ),
    "unmarked": (
        "<div>{menu}</div><div><p>"
        + NOTICE
        + "</p></div><div><h1>{title}</h1>{body}<p>Thanks for reading.</p></div>"
        "<div><div><p>{other}</p></div><div><p>{other}</p></div></div><div>Imprint of the site</div>"
    ),
    "cryptic classes": (
        "<div class=a1>{menu}</div><div class='w with-sidebar'><div class=q><h1>{title}</h1></div>"
        "<div class=k7>{body}</div><div class=k8><p>{other}</p></div><div class=z>"
        + NOTICE
        + "</div></div>"
    ),
    "blog in a form": (
        "<form><div class=site-header><h1>Site</h1>{menu}</div><div class='post category-social'>"
        "<div class=entry-header><h1>{title}</h1></div><div class='entry has-ads'>{body}</div></div>"
        "<div class=commentList><p>{other}</div></form>"
    ),
    "table": (
        "<table><tr><td colspan=2>Site name<tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td>"
        + NOTICE
        + "</table>"
    ),
}


def make_page(layout, seed):
    """Return the HTML of a synthetic page and its expected article text."""
    blocks = [make_prose(f"{seed} {n}", 30 if n else 4) for n in range(3 + seed % 4)]
    menu = "".join(
        f"<a href='/{word}'>{word}</a> "
        for word in make_prose(f"menu {seed}", 8).split()
    )
    parts = {
        "menu": menu,
        "other": make_prose(f"other {seed}", 12),
        "long": make_prose(f"long {seed}", 400),
        "title": blocks[0],
    }
    return LAYOUTS[layout].format(
        body="".join(f"<p>{block}" for block in blocks[1:]), **parts
    ), "\n".join(blocks)


def pages(spark, rows):
    return make_df(spark, PAGES, [dict(zip(PAGES.columns, row)) for row in rows])


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("count", [2, 12])
def test_extracts_article_from_each_layout(layout, count):
    markup, articles = zip(*(make_page(layout, seed) for seed in range(count)))
    assert extract_articles(list(markup)) == list(articles)


def test_detecting_unmarked_boilerplate_requires_multiple_pages():
    markup = [
        f"<div><p>{make_prose('terms', 300)}</p></div><div><p>{make_prose(seed, 20)}</p></div>"
        for seed in range(3)
    ]
    assert extract_articles(markup) == [make_prose(seed, 20) for seed in range(3)]
    assert extract_articles(markup[:1]) != [make_prose(0, 20)]


def test_detects_template_when_articles_differ_by_one_word():
    articles = [f"Story number {number} is short." for number in range(4)]
    markup = [
        f"<div>{NOTICE}</div><div><p>{article}</p><p class=legal>{NOTICE}</p></div>"
        for article in articles
    ]
    assert extract_articles(markup) == articles


def test_uses_cohort_to_extract_article_shorter_than_adjacent_variable_content():
    articles = ["Brief.", *(make_prose(seed, 45) for seed in range(4))]
    markup = [
        f"<div class=x><p>{make_prose(article, 15)}</div><div class=y><p>{article}</div>"
        for article in articles
    ]
    assert extract_articles(markup) == articles


@pytest.mark.parametrize(
    ("caption", "comment_words"), [("", 100), ("<h3>12 Comments</h3>", 1000)]
)
def test_excludes_unmarked_comments_longer_than_article(caption, comment_words):
    articles = [(make_prose(seed, 3), make_prose(-seed, 40)) for seed in range(1, 4)]
    markup = [
        f"<div><h1>{title}</h1><p>{body}</div><div>{caption}<p>{make_prose(title, comment_words)}</div>"
        for title, body in articles
    ]
    assert extract_articles(markup) == ["\n".join(article) for article in articles]


@pytest.mark.parametrize(
    "paragraph", ["<div>{}</div>", "<div><p>{}</p></div>", "<div class=t>{}</div>"]
)
def test_extracts_article_with_one_container_per_paragraph(paragraph):
    articles = [
        [make_prose(f"{seed} {n}", 20) for n in range(4 + seed)] for seed in range(3)
    ]
    layout = "<div class=s><p>{teaser}</div><div><div><a href=/>{teaser}</a></div>{body}<ul><li>{last}</ul></div>"
    markup = [
        layout.format(
            teaser=make_prose(article[0], 30),
            body="".join(map(paragraph.format, article[:-1])),
            last=article[-1],
        )
        for article in articles
    ]
    assert extract_articles(markup) == ["\n".join(article) for article in articles]


def test_handles_multiple_layouts_per_host():
    markup, articles = zip(
        *(
            make_page(layout, 10 * n + seed)
            for seed in range(4)
            for n, layout in enumerate(LAYOUTS)
        )
    )
    assert extract_articles(list(markup)) == list(articles)


@pytest.mark.parametrize("layout", ["semantic", "table"])
def test_exact_and_near_duplicate_articles_are_not_treated_as_boilerplate(layout):
    markup, article = make_page(layout, 3)
    word = article.split()[20]
    actual = extract_articles(
        [markup, markup, markup.replace(word, "edited"), markup, markup]
    )
    assert actual == [
        article,
        article,
        article.replace(word, "edited"),
        article,
        article,
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a&amp;b &lt;c&gt;\n\t d&#233;<b>e</b> <i>f</i><p>g<br>h",
            "a&b <c> dée f\ng\nh",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- no --><p>yes<p hidden>no',
            "yes",
        ),
        (
            "<article>a<ul><li>b<li>c</ul>d<table><tr><td>e<td>f</table></article></div></p>",
            "a\nb\nc\nd\ne\nf",
        ),
        ("<![bogus[ x ]]><p>still read", "still read"),
        ("<div>" * 5000 + "deep", "deep"),
        (
            "<div><p>a<button><div>no</div>never closed</p><p>b&#" + "9" * 5000,
            "a\nb\ufffd",
        ),
        ("just text", "just text"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=[
        "references",
        "unseen",
        "order",
        "marked section",
        "deep",
        "unclosed",
        "bare",
        "no article",
    ],
)
def test_converts_markup_to_text_blocks(markup, text):
    assert extract_articles([markup]) == [text]


TAGS = (
    "a article div form h1 h2 li main nav p script section svg table td tr ul".split()
)
FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "<div class=ad>",
    "<!--",
    "<![",
    "<",
    "&#",
]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, *["word "] * 20]), max_size=30).map(
            "".join
        ),
        max_size=4,
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(markup):
    for text in extract_articles(markup):
        assert not text or all(
            line and line == " ".join(line.split()) for line in text.split("\n")
        )


def test_extracts_very_wide_pages_without_truncation():
    blocks_by_page = [[f"part {seed} {n}" for n in range(6000)] for seed in range(2)]
    markup = [
        "".join(f"<h2>{a}</h2><p>{b}</p>" for a, b in zip(blocks[::2], blocks[1::2]))
        for blocks in blocks_by_page
    ]
    assert extract_articles(markup) == ["\n".join(blocks) for blocks in blocks_by_page]


def test_tree_matching_preserves_order_and_ancestry():
    first_page = parse_page("<h1>a</h1><div><h2>b</h2><p>c</p></div><pre>d</pre>")
    template = align_pages([first_page])[first_page]
    score, pairs = simple_tree_matching(
        template, parse_page("<pre>w</pre><div><h2>x</h2><p>y</p></div><h2>z</h2>")
    )
    assert (score, [node.tag for _, node, _ in pairs]) == (4, ["div"])


def test_splits_skewed_host_and_preserves_edge_case_rows(spark):
    hot_host_rows = [
        (n, f"https://{'WWW.' * (n % 2)}hot.example:80/{n}", *make_page("unmarked", n))
        for n in range(150)
    ]
    small_host_rows = [
        (200 + n, f"http://small.example/{n}?a=b", *make_page("table", n))
        for n in range(2)
    ]
    edge_case_rows = [
        (300, None, "<p>no address", "no address"),
        (None, "::", None, ""),
        (301, "", "", ""),
    ]
    rows = [
        *hot_host_rows,
        *small_host_rows,
        *edge_case_rows,
        *[(400, "http://copies.example/", *make_page("semantic", 1))] * 60,
    ]
    pages_df = with_conflicting_columns(pages(spark, rows)).repartition(5)
    actual = extract_main_text(pages_df, cohort_pages=6, lane_pages=25).collect()
    assert sort_rows(actual) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in rows
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_exact_article_text_from_sample_pages(spark, sample_market):
    def get_expected_text(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<.*?>", inner_html)
                ),
            )
        )

    expected = {
        row.page_id: get_expected_text(row.html)
        for row in PAGES.read(spark, sample_market).collect()
    }
    assert {
        row.page_id: row.text for row in page_texts(spark, sample_market).collect()
    } == expected
