"""Tests for main content extraction on synthetic sites with uninformative or misleading markup."""

import random

import pytest

from tests.llm.samples import prose
from tests.llm.test_html_text import extract_main_text

LAYOUTS = {
    "obfuscated": """<div class=xa><h1>The Site</h1>{menu}</div><div class=xb><div class=xc><h2>{title}</h2>{body}</div>
        <div class=xd><h3>More to read</h3>{teasers}</div></div><div class=xe>{comments}</div><p>{legal}</p>""",
    "title apart": """<div>{menu}</div><div class=k><h1>{title}</h1></div><div class=m><div class=n>{body}</div>
        <div class=o>{teasers}</div></div><div>{legal}</div>""",
    "split by an advert": """<div>{menu}</div><div class=c><h1>{title}</h1><div class=part>{first}</div>
        <div class=advert>{noise}</div><div class=part>{second}</div></div><div>{legal}</div>""",
    "comments inside": """<nav>{menu}</nav><article><h1>{title}</h1>{body}
        <div class=r><h3>What readers say</h3>{comments}</div></article><footer>{legal}</footer>""",
    "comments as articles": """<nav>{menu}</nav><article><h1>{title}</h1>{body}
        <section><h3>What readers say</h3>{nested}</section></article>""",
    "flat": """{menu}<h1>{title}</h1>{body}<hr><div>{legal}</div><form><p>{noise}<input></form>""",
    "misleading frame": """<div>{menu}</div><div class="content-sidebar-wrap"><div class=e><h2>{title}</h2>{body}</div>
        <div class=sidebar>{teasers}</div></div><div class=footer>{legal}</div>""",
    "teasers as articles": """<div>{menu}</div><div class=s><h1>{title}</h1>{body}</div>
        <div class=t><article><h1><a href=/>{noise}</a></h1><p>{noise}</p></article></div>""",
    "heading in a header": """<header><h1>The Site</h1>{menu}</header>
        <article><header><h2>{title}</h2></header>{body}<footer>{noise}</footer></article>""",
    "long notice": """<div class=g><p>{legal} {legal} {legal}</p><button>Agree</button></div><div>{menu}</div>
        <div class=h><h1>{title}</h1>{body}<div class=i><h3>See also</h3>{menu}</div></div>""",
}
BLOCK_TEMPLATES = [
    "<p>{}</p>",
    "<blockquote><p>{}</p></blockquote>",
    "<ol><li>{}</ol>",
    "<pre>\n{}</pre>",
    "<table><tr><td>{}</table>",
    "<h3 id=share-prices>{}</h3>",
    "<figure><img><figcaption>{}</figcaption></figure>",
]


def make_page(layout, page_id, story=None):
    """Return a page's HTML and its expected article text. Pages with the same ``story`` differ only in boilerplate."""
    article_rng = random.Random(f"{layout}{page_id if story is None else story}")
    page_rng = random.Random(page_id)
    title = prose(article_rng.random(), 5)
    blocks = [
        prose(article_rng.random(), 40) for _ in range(article_rng.randrange(3, 9))
    ]
    templates = [
        BLOCK_TEMPLATES[0],
        *article_rng.choices(BLOCK_TEMPLATES, k=len(blocks) - 2),
        BLOCK_TEMPLATES[0],
    ]
    html_blocks = [template.format(block) for template, block in zip(templates, blocks)]
    blocks.insert(-1, "Conclusion")
    html_blocks.insert(-1, "<h4>Conclusion</h4>")

    def render_items(template, min_count, max_count):
        count = page_rng.randint(min_count, max_count)
        return "".join(
            template.format(prose(page_rng.random(), 2), prose(page_rng.random(), 25))
            for _ in range(count)
        )

    source = LAYOUTS[layout].format(
        title=title,
        body="".join(html_blocks),
        first="".join(html_blocks[:-2]),
        second="".join(html_blocks[-2:]),
        menu=f"<ul>{render_items('<li><a href=/>{}</a>', 3, 8)}</ul>",
        teasers=render_items("<div><a href=/>{}</a><p>{}</p></div>", 2, 3),
        comments=render_items("<div><b>{}</b><p>{}</p></div>", 0, 9),
        nested=render_items("<article><b>{}</b><p>{}</p></article>", 0, 9),
        noise=prose(page_rng.random(), 8),
        legal="All rights are kept by the owners of this made-up site, who also count your visits.",
    )
    return source, "\n".join([title, *blocks])


def assert_articles_extracted(pages):
    sources, articles = zip(*pages)
    assert [
        extract_main_text(source, sources[:i] + sources[i + 1 :])
        for i, source in enumerate(sources)
    ] == list(articles)


@pytest.mark.parametrize("count", [3, 20])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout, count):
    assert_articles_extracted([make_page(layout, page_id) for page_id in range(count)])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_duplicate_article_is_not_treated_as_boilerplate(layout):
    assert_articles_extracted(
        [make_page(layout, page_id, story=page_id // 3) for page_id in range(9)]
    )
