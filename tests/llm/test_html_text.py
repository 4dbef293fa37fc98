"""Tests for wrapper inference and text extraction on synthetic sites with known article text."""

import html
import random
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hitsieve.llm import html_text
from hitsieve.llm.html_text import extract_text, infer_wrappers
from hitsieve.llm.main_region import find_main_blocks, has_varying_text
from hitsieve.llm.markup import read_page
from hitsieve.llm.wrappers import WrapperIndex, align, from_json, to_json
from tests.llm.samples import sort_rows, prose

LAYOUTS = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style><script>a="</p>"</script></head>
        <body><header><h1>The Site</h1></header><nav><ul>{menu}</ul></nav><div class="cookie-notice">{noise}</div>
        <main><article><header><h1>{title}</h1><p>{noise}</p></header>{body}<div class="ad">{noise}</div>
        <div>Tell a friend</div><ol>{menu}</ol><section id="comments">{comments}</section></article></main>
        <aside><article><p>{noise}</p></article></aside><footer>&copy; {noise}</footer>""",
    "named": """<body class="has-sidebar"><form id="page"><div id="top">{menu}</div><div class="layout with-sidebar">
        <div class="post post-{number}"><h1>{title}</h1><div class="text">{body}</div></div>
        <div class="sidebar"><p>{noise}</p></div></div><div class="commentList">{comments}</div></form>""",
    "unnamed": """<div><ul>{menu}</ul></div>{notice}<div><h1>{title}</h1>{body}</div>
        <div><h3>Readers</h3>{comments}</div>
        <div>All rights are kept by the owners of this made-up site</div>""",
    "untitled": """<div class=q>{menu}</div><div class=w><h4>{title}</h4>{body}</div>
        <div class=z>{comments}{comments}{comments}<div><p>{noise}</p></div><div><p>{noise}</p></div></div>""",
    "tabled": """<TABLE><TR><TD colspan=2>Welcome to the site<TR><TD>{menu}<TD><H1>{title}</H1>{body}
        <TR><TD colspan=2>{noise}</TABLE>""",
}


def make_page(layout, page_id):
    """Return a page's HTML and its expected article text."""
    rng = random.Random(f"{layout}{page_id}")
    blocks = [prose(rng.random(), 5)] + [
        f"{prose(rng.random(), 40)} <a> & b" for _ in range(rng.randrange(1, 7))
    ]
    templates = [
        "<p>{}</p>",
        "<p>\n {}",
        "<p><b>{}</b><!-- <p>no -->",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
    ]
    escaped = map(html.escape, blocks[1:])
    parts = {
        "body": "".join(
            rng.choice(templates if i else templates[:1]).format(block)
            for i, block in enumerate(escaped)
        ),
        "menu": "".join(
            f'<li><a href="/a>b">{prose(rng.random(), 2)}</a>'
            for _ in range(rng.randrange(2, 9))
        ),
        "comments": "".join(
            f"<div><p>{prose(rng.random(), 30)}</p></div>"
            for _ in range(rng.randrange(5))
        ),
        "notice": rng.choice(["", "<div>This site has news for you</div>"]),
    }
    source = LAYOUTS[layout].format(
        title=blocks[0], noise=prose(rng.random(), 8), number=page_id, **parts
    )
    return source, "\n".join(blocks)


def infer_wrapper(sources):
    return from_json(
        to_json(reduce(align, (read_page(source)[0] for source in sources)))
    )


def extract_main_text(source, other_sources=()):
    page_tree, blocks = read_page(source)
    return "\n".join(
        blocks[i]
        for i in find_main_blocks(
            align(infer_wrapper([source, *other_sources]), page_tree)
        )
    )


def test_mismatches_become_slots_optionals_and_repeats():
    entry = "<div class=a>{}</div><div class=b>same</div>"
    first = f"<h1>Books</h1>{entry.format(1)}<center>end</center>"
    second = f"<h1>Books</h1><address>new</address>{entry.format(2)}{entry.format(3)}<center>end</center>"
    assert infer_wrapper([first, second]).pattern() == (
        "<body><h1>FIXED</h1>(<address>FIXED</address>)?(<div>TEXT</div><div>FIXED</div>)+<center>FIXED</center></body>"
    )


@pytest.mark.parametrize("count", [1, 2, 30])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout, count):
    sources, articles = zip(*(make_page(layout, page_id) for page_id in range(count)))
    actual = [
        extract_main_text(source, sources[:i] + sources[i + 1 :])
        for i, source in enumerate(sources)
    ]
    # An unmarked line inside the article can only be identified as boilerplate given a second page.
    assert actual == (
        [f"{articles[0]}\nTell a friend"]
        if (layout, count) == ("semantic", 1)
        else list(articles)
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("just  text &amp; a < b &#233;&nbsp;x", "just text & a < b é x"),
        (
            "<article><p>in<i>line</i> <a>link</a><br>next<span hidden>no</span><button>no</button>",
            "inline link\nnext",
        ),
        (
            "<article><p><a href=x>a link</a></p><pre><span class=comment># code</span></pre>",
            "a link\n# code",
        ),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        ("<p>before<script>never closed", "before"),
        ("<div>" * 5000 + "deep" + "</p>" * 5000, "deep"),
        ("<p>a &#" + "9" * 5000 + ";" + "<a " * 20_000, "a \N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(7),
)
def test_handles_markup_edge_cases(source, text):
    assert extract_main_text(source) == extract_main_text(source, [source] * 3) == text


@pytest.mark.parametrize("depth", [47, 60, 3000])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_at_any_nesting_depth(layout, depth):
    sources, articles = zip(*(make_page(layout, page_id) for page_id in range(3)))
    sources = ["<div>" * depth + source + "</div>" * depth for source in sources]
    assert extract_main_text(sources[0], sources[1:]) == articles[0]


def test_deeply_nested_end_tags_close_matching_elements():
    comments = (
        "<div class=comments>"
        + "<div>" * 60
        + "first"
        + "</div>" * 60
        + "<p>second</p></div>"
    )
    assert (
        extract_main_text(f"<article><p>before</p>{comments}<p>after</p></article>")
        == "before\nafter"
    )


def test_extracts_deeply_nested_pages_on_executors(spark):
    cases = [
        (key, "https://deep.example/", *make_page("semantic", key)) for key in range(3)
    ]
    rows = [(key, url, "<div>" * 20_000 + source) for key, url, source, _ in cases]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    actual = extract_text(pages, infer_wrappers(pages)).collect()
    assert sort_rows(actual) == sort_rows(
        (key, url, text) for key, url, _, text in cases
    )


TAGS = "div p li ul td tr table h1 article main nav header a br".split()
TOKENS = ["x", "y", *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/"))]


@given(st.lists(st.lists(st.sampled_from(TOKENS)), min_size=1))
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
def test_alignment_assigns_each_block_to_exactly_one_slot(token_lists):
    sources = ["".join(tokens) for tokens in token_lists]
    page_tree, blocks = read_page(sources[0])
    aligned = align(infer_wrapper(sources[::-1]), page_tree)
    assert sorted(
        block_id for term in aligned.terms() for block_id in term.blocks
    ) == list(range(len(blocks)))
    assert len(set(find_main_blocks(aligned))) == len(find_main_blocks(aligned))


def number_to_letters(number):
    return "".join("bcdfghjklm"[int(digit)] for digit in str(number))


def make_page_with_boilerplate(layout, page_id, box_count):
    """Return a page's HTML and its expected article text.

    The boxes and last line can only be identified as boilerplate given another page with the same layout.
    """
    title = prose(f"title{layout} {page_id}", 5)
    body = prose(f"body{layout} {page_id}", 40)
    boilerplate = "".join(
        f"<div class={number_to_letters(box)}>Box {box} of {layout}</div>"
        for box in range(box_count)
    )
    unique_nav = f"<nav class={number_to_letters(page_id)}>menu</nav>"
    inner_html = f"<h1>{title}</h1><p>{body}</p>{boilerplate}<div>Tell a friend</div>{unique_nav}"
    return (
        f"<div class={number_to_letters(layout)}>{inner_html}</div>",
        f"{title}\n{body}",
    )


def test_wrapper_preserves_all_slots_and_text():
    sources = [
        f'<article><div class="{number_to_letters(i)}">text {i}</div></article>'
        for i in range(100)
    ]
    wrapper = infer_wrapper(sources * 2)
    assert [term.pages for term in wrapper.terms() if term.checksum is not None] == [
        2
    ] * 100
    assert find_main_blocks(align(wrapper, read_page(sources[7])[0])) == [0]


def test_page_counts_are_summed_regardless_of_layout_order():
    first, second = (
        [make_page_with_boilerplate(layout, page_id, 2)[0] for layout in range(5)]
        for page_id in range(2)
    )
    assert [
        term.pages
        for term in align(infer_wrapper(first), infer_wrapper(second[::-1])).children
    ] == [2] * 5


def test_index_prunes_wrapper_without_changing_main_blocks():
    sources = [
        make_page_with_boilerplate(layout, page_id, 3)[0]
        for layout in range(100)
        for page_id in range(2)
    ]
    sources += [
        make_page(layout, page_id)[0] for layout in LAYOUTS for page_id in range(5)
    ]
    wrapper = infer_wrapper(sources)
    index = WrapperIndex(wrapper)
    for tree, _ in map(read_page, sources[-40:]):
        pruned = index.for_page(tree)
        assert 5 * len(list(pruned.terms())) < len(list(wrapper.terms()))
        assert find_main_blocks(
            align(pruned, tree), has_varying_text(wrapper)
        ) == find_main_blocks(align(wrapper, tree))


@pytest.mark.parametrize(
    ("counts", "boxes"),
    [([4], 1200), ([30] + [2] * 60, 25)],
    ids=["large pages", "many layouts"],
)
def test_removes_boilerplate_on_host_with_thousands_of_terms(
    spark, either_scale, counts, boxes
):
    cases = [
        make_page_with_boilerplate(layout, i, boxes)
        for layout, count in enumerate(counts)
        for i in range(count)
    ]
    cases = [(key, "https://wide.example/", *page) for key, page in enumerate(cases)]
    cases += [
        (None, "https://small.example/", *make_page("semantic", key))
        for key in range(3)
    ] + [(None, None, None, "")]
    pages = spark.createDataFrame(
        [row[:3] for row in cases], "page_id long, url string, html string"
    )
    actual = extract_text(pages, infer_wrappers(pages)).collect()
    assert sort_rows(actual) == sort_rows(
        (key, url, text) for key, url, _, text in cases
    )


def test_wrapper_is_applied_to_every_shard_of_a_host(spark, monkeypatch):
    monkeypatch.setattr(html_text, "ATTACHED_BYTES", 0)
    monkeypatch.setattr(html_text, "PAGES_PER_SHARE", 2)
    cases = [
        (key, f"https://{layout}.example/{key}", *make_page(layout, key))
        for layout in LAYOUTS
        for key in range(25)
    ]
    pages = spark.createDataFrame(
        [row[:3] for row in cases], "page_id long, url string, html string"
    )
    actual = extract_text(pages, infer_wrappers(pages)).collect()
    assert sort_rows(actual) == sort_rows(
        (key, url, text) for key, url, _, text in cases
    )


def test_extracts_every_row_with_its_host_wrapper(spark, either_scale):
    cases = [
        (key, f"https://{layout}.example/{key}", *make_page(layout, key))
        for layout in LAYOUTS
        for key in range(25)
    ]
    long_text = "\n".join(prose(seed, 5) for seed in range(20_000))
    cases += [
        (None, None, None, ""),
        (1, "no url", "", ""),
        (2, None, *make_page("named", 99)),
        cases[0],
    ]
    cases += [
        (
            3,
            "HTTP://me@Long.example:80",
            "<p>" + long_text.replace("\n", "<p>"),
            long_text,
        )
    ]
    pages = spark.createDataFrame(
        [row[:3] for row in cases], "page_id long, url string, html string"
    )
    pages = pages.withColumns(dict.fromkeys(["host", "wrapper", "text"], lit("extra")))
    wrappers = infer_wrappers(pages)
    assert sort_rows(extract_text(pages, wrappers).collect()) == sort_rows(
        (key, url, text) for key, url, _, text in cases
    )
    assert sorted(row["host"] for row in wrappers.collect()) == sorted(
        f"{name}.example" for name in [*LAYOUTS, "long"]
    )
    assert sort_rows(infer_wrappers(pages.repartition(5)).collect()) == sort_rows(
        wrappers.collect()
    )
    assert extract_text(pages.limit(0), infer_wrappers(pages.limit(0))).collect() == []
