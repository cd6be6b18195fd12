"""Tests for main text extraction. All sites, articles and reader comments are synthetic."""

import html
import random
import re

import pytest

from hearthline.llm import main_text
from hearthline.llm.main_text import extract_main_text
from hearthline.llm.page_shapes import parse_page
from hearthline.llm.queries import page_articles
from hearthline.llm.wrappers import SLOT, infer_wrapper
from tests.llm.corpora import sort_rows, generate_text
from tests.support import make_df, rows

PAGE_SCHEMA = "page_id long, url string, html string, text string, layout string"

TEMPLATES = {
    "landmarks": "<header><h1>Site</h1><p>Tagline</p></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>"
    "</header>{start}<aside>{teaser}</aside>{rest}<footer>{teaser}</footer></article><section>{comments}</section>",
    "classes": '<div class="cookie-bar">{legal}</div><div class="page with-sidebar"><div class="post"><h1>{title}</h1>'
    '{start}<div class="adSlot2">{teaser}</div>{rest}</div><div id="sidebar">{teaser}</div><div id=comments>{comments}',
    "numbered": '<div class="c1">{menu}</div><div class="post-header"><h1>{title}</h1><p>{teaser}</p></div>'
    '<div class="c3ad9">{start}{rest}</div><div class="c3ad8"><p>{teaser}</p></div>',
    "ids": '<h1>{title}</h1><div id="b1">{start}{rest}</div><div id="b2"><p>{teaser}</p></div><div id="b3">{comments}',
    "anonymous": "<div>{menu}</div><div><p>{legal}</p></div><div><div><h1>{title}</h1>{start}<div>Sign up today</div>"
    "{rest}</div><div><h3>Opinions</h3>{comments}</div></div><div><p>{teaser}</p></div><div>{legal}</div>",
    "split": '<div class="a">{menu}</div><div class="b"><h1>{title}</h1></div><div class="c">{start}</div>'
    '<div class="d">{teaser}</div><div class="c">{rest}</div><div class="e">{comments}</div>',
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{start}{rest}<td>{teaser}<tr><td>{legal}</table>",
    "flat": "{menu}<h1>{title}</h1>{start}{rest}<div>{comments}</div><form><p>{teaser}</p></form><div>{legal}</div>",
}


def make_site_page(template, seed):
    """Return a page's HTML and its article text. The comments and legal notice are often longer than the article."""
    rng = random.Random(seed)

    def random_text(num_words):
        return generate_text(rng.random(), num_words)

    title, intro_paragraphs, body_blocks = (
        random_text(5),
        [random_text(30) for _ in range(rng.randint(1, 3))],
        [],
    )
    for _ in range(rng.randint(0, 2)):
        body_blocks += [
            ("h2", random_text(3)),
            *(("p", random_text(30)) for _ in range(rng.randint(1, 2))),
        ]
    markup = template.format(
        title=title,
        start="".join(f"<p>{text}</p>" for text in intro_paragraphs),
        rest="".join(f"<{tag}>{text}</{tag}>" for tag, text in body_blocks),
        menu="<ul>"
        + "".join(
            f'<li><a href="/">{random_text(2)}</a>' for _ in range(rng.randint(2, 5))
        )
        + "</ul>",
        comments="".join(
            f"<div><h4>{random_text(2)}</h4><p>{random_text(40)}</p></div>"
            for _ in range(rng.randint(0, 6))
        ),
        teaser=random_text(15),
        legal=generate_text("legal", 25),
    )
    return markup, "\n\n".join(
        [title, *intro_paragraphs, *(text for _, text in body_blocks)]
    )


def make_pages_df(spark, input_rows):
    return make_df(spark, PAGE_SCHEMA, [(*row, "extra", "extra") for row in input_rows])


def infer_wrapper_string(*markups):
    return str(infer_wrapper(parse_page(markup).shape for markup in markups))


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>a <b>b</B>c\n &amp;lt; &#233;&nbsp;<p title='>'>d<br>e<br> <br>f",
            ["a bc &lt; é", "d e", "f"],
        ),
        (
            '<script>"<p>x"</script><!-- <p>y --><style>z</style>1 < 2</span></div>3<a href="',
            ["1 < 2", "3"],
        ),
        (
            '<p>a<span hidden>x<span>y</span>z</span><svg><text>w</text></svg>b<div style="display: none">v',
            ["ab"],
        ),
        ("<p>a<button>x</p><p>b", ["a", "b"]),
        ("<div>x" * 5000, ["x"] * 5000),
    ],
    ids=["inline", "raw", "hidden", "unclosed", "deep"],
)
def test_parses_text_blocks_from_malformed_html(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


def test_mismatches_become_optional_and_repeated_groups():
    assert infer_wrapper_string(
        "<h1>a</h1><pre>b</pre>", "<h1>a</h1><h2>c</h2><pre>b</pre>"
    ) == ("<page><h1>#</> <h2>#</>? <pre>#</></>")
    assert (
        infer_wrapper_string("<div>a</div>", "<div>a</div>" * 3, "<h1>b</h1>").count(
            "<div>#</>*"
        )
        == 1
    )
    pair = "<dt>a<dd>b"
    assert (
        infer_wrapper_string(pair, pair * 3, pair * 2, pair)
        == "<page>(<dt>#</> <dd>#</>)+</>"
    )


def test_wrapper_contains_each_page_slot_exactly_once():
    rng = random.Random(7)
    tokens = [
        "x",
        "x",
        "<div>",
        "</div>",
        "<div class=a>",
        "<p>",
        "<h2>",
        "</h2>",
        "<li>",
        "<dt>",
        "<dd>",
        "<pre>",
    ]
    for size in (5, 20, 60, 900) * 10:
        pages = [
            parse_page("x" + "".join(rng.choices(rng.sample(tokens, 8), k=size)))
            for _ in range(8)
        ]
        slots = [
            term
            for term in infer_wrapper(page.shape for page in pages).descendants()
            if term.label == SLOT
        ]
        for page_index, page in enumerate(pages):
            assert sorted(
                slot_index
                for slot in slots
                for slot_index in slot.uses.get(page_index, [])
            ) == list(range(len(page.slots)))


def test_extracts_articles_across_templates(spark, monkeypatch, large_table_plans):
    monkeypatch.setattr(main_text, "SHAPES_PER_WRAPPER", 12)
    pages = [
        (name, *make_site_page(template, f"{name}{seed}"))
        for name, template in TEMPLATES.items()
        for seed in range(40)
    ]
    pages += [("lone", *make_site_page(TEMPLATES["landmarks"], 0))] + [
        ("copies", *make_site_page(TEMPLATES["classes"], 1))
    ] * 3
    input_rows = [
        (page_id, f"https://{host}.example/{page_id}", markup)
        for page_id, (host, markup, _) in enumerate(pages)
    ]
    actual = rows(
        extract_main_text(make_pages_df(spark, input_rows)).orderBy("page_id"), "text"
    )
    assert [
        host
        for (host, _, article), (text,) in zip(pages, actual, strict=True)
        if text != article
    ] == []


def test_wrapper_preserves_order_and_labels_of_many_children():
    divs = [f'<div class="box{i}">a</div>' for i in range(300)]
    expected = [f"<div.box{i}>#</>" + "?" * (i == 150) for i in range(300)]
    assert (
        infer_wrapper_string("".join(divs), "".join(divs[:150] + divs[151:]))
        == f"<page>{' '.join(expected)}</>"
    )


def test_excludes_adjacent_teaser_regardless_of_article_length(spark):
    rng = random.Random(3)
    input_rows = []
    expected = []
    for num_pairs in (20, 60, 70, 400):
        for tags in (["h2"], ["h2", "h3", "h4", "pre", "blockquote"]):
            for extra_pairs in range(4):
                blocks = [
                    (tag, generate_text(rng.random(), 9))
                    for _ in range(num_pairs + extra_pairs)
                    for tag in (rng.choice(tags), "p")
                ]
                blocks.insert(0, ("h1", generate_text(rng.random(), 5)))
                markup = "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks)
                teaser = f"<div><p>{generate_text(rng.random(), 15)}</p></div>"
                input_rows.append(
                    (
                        len(input_rows),
                        f"https://site{num_pairs}-{len(tags)}.example/",
                        markup + teaser,
                    )
                )
                expected.append("\n\n".join(text for _, text in blocks))
    actual = rows(
        extract_main_text(make_pages_df(spark, input_rows)).orderBy("page_id"),
        "url",
        "text",
    )
    assert [
        url
        for (url, text), article in zip(actual, expected, strict=True)
        if text != article
    ] == []


def test_handles_edge_case_pages(spark):
    long_blocks = [generate_text(seed, 20) for seed in range(3000)]
    long_page = "".join(
        f"<h2>{text}</h2>" if i % 2 else f"<p>{text}"
        for i, text in enumerate(long_blocks)
    )
    cases = [
        (1, "http://a.example/", None, ""),
        (2, None, "bare text", "bare text"),
        (2, None, "bare text", "bare text"),
        (None, "http://b.example/", "<nav>Home</nav><footer>Imprint</footer>", ""),
        (
            4,
            "http://d.example/",
            "<div><div>First part</div><div>Second part</div></div>",
            "First part\n\nSecond part",
        ),
        (3, "http://c.example/", long_page, "\n\n".join(long_blocks)),
    ]
    actual = rows(extract_main_text(make_pages_df(spark, [case[:3] for case in cases])))
    assert sort_rows(actual) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_page_articles_extracts_sample_articles(spark, sample_dir):
    expected = []
    for page_id, url, markup in rows(spark.read.parquet(f"{sample_dir}/pages.parquet")):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(rows(page_articles(spark, sample_dir))) == sorted(expected)
