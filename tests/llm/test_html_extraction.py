"""Tests for HTML parsing, wrapper inference and text extraction on synthetic sites with known articles."""

import random
import re
from functools import reduce

import pytest

from fleetgrain.llm import wrappers
from fleetgrain.llm.html_blocks import TEXT, parse_blocks
from fleetgrain.llm.html_extraction import extract_main_text, infer_wrappers
from fleetgrain.llm.main_text import extract_article_text
from fleetgrain.llm.wrappers import Wrapper
from fleetgrain.sources.scratch import create_small_dataframe
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    in_any_order,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import simulate_large_data

SCHEMA = "page_id bigint, url string, html string"
LEGAL_TEXT = " ".join(words("legal", 120))
LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><div class=ad>{advert}</div><article><header>{title}"
    "</header>{body}<aside>{advert}</aside><section id=comments>{comments}</section></article><footer>{legal}</footer>",
    "named": "<div class='page has-sidebar'><div id=topNav>{menu}</div><div class='post post-{number}'>{title}"
    "<div class=entry>{body}<div class=promo>{advert}</div></div></div><div class=sidebar><p>{advert}</div>"
    "<form><label>Mail</label><button>Go</button></form><div class=comment-list>{comments}</div></div>",
    "nameless": "<div>{menu}</div><div><p>{legal}</div><div>{title}{body}</div><div><h3>Said</h3>{comments}</div>"
    "<div>{advert}</div>",
    "obscure": "<div class=xa>{menu}</div><div class=xb><div class=xc>{title}</div><div class=xd>{body}"
    "<div class=xe>Tell a friend</div><div class=xf>{menu}</div></div><div class=xg>{comments}</div></div>"
    "<div class=xh>{legal}</div>",
    "headline in a header": "<form><div id=header><h1>Site</h1></div><div class=post><div class=post-header>{title}"
    "</div><div class=post-body>{body}</div></div><div id=comments>{comments}{legal}</div></form>",
    "sections": "<div class=top>{menu}</div><div class=story>{title}<section class=part>{body}</section></div>",
    "table": "<table><tr><td>{menu}<td>{title}{body}<td>{advert}<tr><td>{legal}</table>",
    "flat": "{menu}{title}{body}<div>{legal}</div>",
    "comments as articles": "<main><article>{title}{body}</article><section><article><p>{advert}</article>"
    "<article><p>{legal}{number}</article></section></main>",
}


def page(layout, page_number):
    """Return the HTML of a synthetic page and its expected article text."""
    rng = random.Random(page_number)

    def random_text(max_words):
        return " ".join(words(rng.random(), rng.randint(2, max_words)))

    blocks = (
        [("p", random_text(5))]
        if page_number == 0
        else [(rng.choice(["p", "p", "p", "h2"]), random_text(90)) for _ in range(9)]
    )
    title = random_text(6)
    comments = [
        f"<div><div>{random_text(2)}</div><p>{random_text(60)}</p></div>"
        for _ in range(rng.randrange(20))
    ]
    html = LAYOUTS[layout].format(
        menu="<ul>"
        + "".join(
            f"<li><a href='/'>{random_text(2)}</a>" for _ in range(rng.randint(3, 7))
        )
        + "</ul>",
        title=f"<h1>{title}</h1>",
        body="".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks),
        advert=random_text(25),
        comments="".join(comments),
        legal=LEGAL_TEXT,
        number=page_number,
    )
    article = "\n".join([title, *(text for _, text in blocks)])
    return (
        f"<html><head><title>{title}</title></head><body>{html}</body></html>",
        article,
    )


def induce_wrapper(*html_pages):
    return reduce(
        Wrapper.generalise, (Wrapper.of(parse_blocks(html)) for html in html_pages)
    )


def tokens(block):
    return (
        TEXT
        if block.tag == TEXT
        else f"<{block.key}>{''.join(map(tokens, block.children))}</{block.key}>"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a <b>b</b>c\n\t d<p>&lt;p&gt; &amp;amp; &#233;&eacute;<br>e",
            "a bc d\n<p> &amp; éé\ne",
        ),
        ("<p>a<script>x = '</p>'</script><!-- <p>b --><style>p {}</style>c</p>", "ac"),
        (
            "<P title='a > b'>1 < 2</i></div> <span class=ad>buy <span>it</span> now</span>yes<p hidden>no",
            "1 < 2 yes",
        ),
        (
            "<p><a href=x>only a link</a><p>and more<img class=ad> text<b",
            "only a link\nand more text",
        ),
        ("just text", "just text"),
        (
            "<div><h2>T</h2><section><h3>a</h3><p>b</section><section><p>long text</section>",
            "T\na\nb\nlong text",
        ),
        (
            "<div class=x><h2>Title</h2><div class=y><p>long text<p>more</div></div>",
            "Title\nlong text\nmore",
        ),
        ("<div>" * 5000 + "deep<p>er" + "</div>" * 5000, "deep\ner"),
        ("<nav>menu</nav><footer>end</footer>", ""),
    ],
    ids=[
        "white space",
        "scripts",
        "inline",
        "links",
        "plain",
        "sections",
        "lesser title",
        "deep",
        "no article",
    ],
)
def test_extracts_text_from_single_page(html, text):
    assert (
        extract_article_text(parse_blocks(html), None)
        == extract_article_text(parse_blocks(html), induce_wrapper(html))
        == text
    )


def test_mismatches_become_slots_optional_parts_and_repeated_groups():
    wrapper = induce_wrapper(
        "<h1>Shop</h1><p>new<dl><dt>a<dd>1</dl>",
        "<h1>Shop</h1><dl><dt>b<dd>2<dt>c<dd>3<dd>4</dl>",
    )
    expected = "<page><h1>#text</h1>(<p>#text</p>)?<dl>(<dt>#text</dt>(<dd>#text</dd>)+)+</dl></page>"
    assert (
        wrapper.expression()
        == Wrapper.from_lists(wrapper.to_lists()).expression()
        == expected
    )
    heading, _, definition_list = wrapper.children
    assert (
        heading.children[0].constant is not None
        and definition_list.children[0].children[0].constant is None
    )


@pytest.mark.parametrize("seed", range(30))
def test_wrapper_matches_all_training_pages(seed):
    rng = random.Random(seed)
    fragments = [
        "<p>a</p>",
        "<h2>b</h2>",
        "<ul><li>c<li>d</ul>",
        "<ul><li><p>e</ul>",
        "<pre>f<br>g</pre>",
    ]
    html_pages = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(4)]
    pattern = re.compile(induce_wrapper(*html_pages).expression())
    assert all(pattern.fullmatch(tokens(parse_blocks(html))) for html in html_pages)


def test_trimmed_wrapper_respects_node_limit_and_extracts_all_text(monkeypatch):
    monkeypatch.setattr(wrappers, "MAX_NODES", 40)
    class_names = words(0, 300)
    html = "<article>" + "".join(f"<p class={name}>{name}</p>" for name in class_names)
    wrapper = induce_wrapper(html).trimmed()
    assert len(list(wrapper.nodes())) == 40 and extract_article_text(
        parse_blocks(html), wrapper
    ) == "\n".join(class_names)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_articles_from_seen_and_unseen_pages(layout):
    pages = [page(layout, i) for i in range(20)]
    wrapper = induce_wrapper(*(html for html, _ in pages[:8]))
    for html, article in pages:
        assert extract_article_text(parse_blocks(html), wrapper) == article


@pytest.mark.parametrize(
    "layout",
    ["semantic", "named", "headline in a header", "comments as articles", "sections"],
)
def test_semantic_markup_needs_only_one_training_page(layout):
    for html, article in (page(layout, i) for i in range(1, 9)):
        assert extract_article_text(parse_blocks(html), induce_wrapper(html)) == article


@pytest.mark.parametrize("others", [0, 1, 6])
def test_duplicate_articles_are_not_treated_as_boilerplate(others):
    html, article = page("semantic", 3)
    html = html.replace("<aside>", "<blockquote>Said so.</blockquote><aside>")
    article = f"{article}\nSaid so."
    wrapper = induce_wrapper(
        *[html] * 4, *(page("semantic", 10 + i)[0] for i in range(others))
    )
    assert extract_article_text(parse_blocks(html), wrapper) == article


@pytest.mark.parametrize("left_out", ["flat", "nameless"])
def test_wrapper_supports_multiple_layouts_per_host(left_out):
    # "flat" and "nameless" end in the same attribute-less element, holding fixed text in one and an advert in the
    # other. A union-free expression maps both to a single slot, so each run excludes one of them.
    pages = [
        page(layout, i) for i in range(1, 7) for layout in LAYOUTS if layout != left_out
    ]
    wrapper = induce_wrapper(*(html for html, _ in pages))
    for html, article in pages:
        assert extract_article_text(parse_blocks(html), wrapper) == article


def test_extraction_is_independent_of_partitioning_and_join_strategy(spark):
    page_counts = dict.fromkeys(LAYOUTS, 8) | {"flat": 90}
    pages = [
        (layout, i, *page(layout, i))
        for layout, count in page_counts.items()
        for i in range(count)
    ]
    rows = [
        (page_id, f"http://{layout}.test/{i}", html)
        for page_id, (layout, i, html, _) in enumerate(pages)
    ]
    pages_df = create_small_dataframe(spark, rows, SCHEMA)
    assert sorted(infer_wrappers(pages_df.coalesce(1)).collect()) == sorted(
        infer_wrappers(pages_df.repartition(5)).collect()
    )
    with simulate_large_data(spark):
        actual = extract_main_text(pages_df).orderBy("page_id").collect()
    assert [row.text for row in actual] == [article for *_, article in pages]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    (html, article), long_text = page("semantic", 3), generate_text(1, 100_000)
    cases = [(1, "http://copies.test/", html, article)] * 4
    cases += [(None, None, html, article), (2, "no host", html, article)]
    cases += [(3, "http://a.test/", None, ""), (4, "http://a.test/", "", "")]
    cases += [(5, "http://a.test/", "<p>" + long_text.replace("\n", "<p>"), long_text)]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, [case[:3] for case in cases], SCHEMA),
        "text",
        "_host",
        "wrapper",
    )
    actual = extract_main_text(pages_df).collect()
    assert_conflicting_columns_preserved(actual)
    expected = [(page_id, url, text) for page_id, url, _, text in cases]
    assert in_any_order(
        (row.page_id, row.url, row.text) for row in actual
    ) == in_any_order(expected)
    assert extract_main_text(pages_df.limit(0)).count() == 0
