"""Tests for article extraction from HTML. All pages are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.pages import STYLES, RandomPage
from tests.llm.texts import documents, generate_text, with_clashing_columns
from touchline.llm.extraction import article, main_text
from touchline.llm.queries import page_texts

BLOCKS = [
    "A headline",
    generate_text(1, 70),
    "Short.",
    generate_text(2, 90),
    generate_text(3, 60),
    "The end.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
MENU = "".join(
    f'<a href="/{word}">{word}</a> ' for word in generate_text(4, 12).split()
)
NOTE = generate_text(5, 25)
ADVERT = generate_text(6, 15)
COMMENTS_HTML = "".join(
    f'<div><a href="/u">reader</a><p>{generate_text(seed, 50)}</p></div>'
    for seed in range(10, 22)
)


def render_blocks(template: str, blocks=BLOCKS[1:]) -> str:
    return "".join(template.format(block) for block in blocks)


BODY = TITLE + render_blocks("<p>{}</p>")

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header>{TITLE}</header>
        {render_blocks("<section><div><p>{}</p></div></section>")}<footer>{NOTE}</footer><article>{NOTE}</article></article>
        <div>{COMMENTS_HTML}</div></main><aside>{NOTE}</aside><footer>{NOTE}</footer>""",
    "named boxes": f"""<div id="siteHeader"><h1>Site</h1></div><div class="cookie-bar">{NOTE}</div>
        <div class="page has-sidebar"><div class=text>{BODY}</div>
        <div class="sidebar"><p>{generate_text(7, 400)}</p></div></div>
        <div id=comments>{render_blocks("<p>{}</p>", [generate_text(8, 300)] * 4)}</div>""",
    "bare boxes": f"<div>{NOTE}</div><div>{MENU}</div><div>{BODY}</div><div>{COMMENTS_HTML}</div><div>{NOTE}</div>",
    "opaque names": f"""<div class="qa">{NOTE}</div><div class="zt">{TITLE}{render_blocks("<div>{}</div>")}</div>
        <div class="kk"><p>{ADVERT}</p></div><div class="w">{COMMENTS_HTML}</div>""",
    "table": f"""<table><tr><td width=20%>{MENU}<br>{ADVERT}<td valign=top>{"<br><br>".join(BLOCKS)}
        <tr><td colspan=2>{NOTE}</table>""",
    "split by an advert": f"""<div class=top>{TITLE}</div><div class=part>{render_blocks("<p>{}", BLOCKS[1:4])}</div>
        <div class=x><p>{ADVERT}</p></div><div class=part>{render_blocks("<p>{}", BLOCKS[4:])}</div><div>{NOTE}</div>""",
    "frame named after its sidebar": f"""<div>{NOTE}</div><div class="layout sidebar-right">
        <div><h2>{BLOCKS[0]}</h2>{render_blocks("<p>{}")}</div><div class=sidebar><p>{generate_text(7, 400)}</div></div>""",
    "sidebar named like a frame": f"""<div class="sidebar-content"><h3>About</h3><p>{generate_text(7, 400)}</div>
        <div><h2>{BLOCKS[0]}</h2>{render_blocks("<p>{}</p><div class='ad-container'>Buy</div>")}</div>""",
    "sections in bare boxes": f"""<div>{TITLE}<div>{render_blocks("<p>{}", BLOCKS[1:4])}</div><div><p>{ADVERT}</div>
        <div>{render_blocks("<p>{}", BLOCKS[4:])}</div>{COMMENTS_HTML}<div><b>A reader</b><p>{generate_text(9, 60)}</div></div>""",
    "furniture inside": TITLE
    + render_blocks(
        "<p>{}</p><div class='ad'>Buy</div><form><label>Mail<input></form>"
    ),
    "page in a form": f"<form><nav>{MENU}</nav><div>{BODY}</div><footer>{NOTE}</footer></form>",
    "hidden": f"<div>{BODY}<p hidden>{NOTE}</p><p style='display: none'>{NOTE}</p><template><p>{NOTE}</template></div>",
    "lists": f"<div>{TITLE}<ul>{render_blocks('<li>{}')}</ul><ul>{render_blocks('<li><a href=x>{}</a>', NOTE.split())}</ul></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = "<!DOCTYPE html><head><title>T</title><style>p{}</style><script>if (a<b) x = '</p>'</script></head>"
    assert article(
        f"{head}<body class='nav-open'><!-- <p>no</p> -->{LAYOUTS[layout]}"
    ) == "\n".join(BLOCKS)


@pytest.mark.parametrize("style", STYLES)
def test_exact_match_rate_on_random_layouts_is_at_least_90_percent(style):
    pages = [RandomPage(style, seed) for seed in range(200)]
    num_exact_matches = sum(
        article(page.html) == "\n".join(page.blocks) for page in pages
    )
    assert num_exact_matches >= (200 if style in ("semantic", "named") else 180)


@pytest.mark.parametrize("opening", ["<div><h1>{}</h1>", "<form><article><h2>{}</h2>"])
def test_prefers_short_article_over_longer_notice_and_comments(opening):
    headline = "Rain is expected in the north for the rest of the week"
    text = generate_text(1, 12)
    header = f"<div><h1>The Site</h1></div><div><p>{generate_text(2, 45)}</div>"
    assert (
        article(
            f"{header}{opening.format(headline)}<p>{text}</article></div>{COMMENTS_HTML}"
        )
        == f"{headline}\n{text}"
    )


@pytest.mark.parametrize("paragraphs", [1, 3, 40])
@pytest.mark.parametrize("depth", [2, 5])
@pytest.mark.parametrize("box", ["<div>", "<div class=row>"])
@pytest.mark.parametrize(
    "headline",
    [BLOCKS[0], generate_text(30, 10), generate_text(30, 30)],
    ids=["short", "long", "very long"],
)
def test_extracts_body_deeply_nested_below_headline(headline, box, depth, paragraphs):
    blocks = [generate_text(seed, 48) for seed in range(100, 100 + paragraphs)]
    body = box * depth + render_blocks("<p>{}</p>", blocks) + "</div>" * depth
    page = f"<div class=post><h1>{headline}</h1>{body}</div><div>{COMMENTS_HTML}</div><div>{NOTE}</div>"
    assert article(page) == "\n".join([headline, *blocks])


@pytest.mark.parametrize(
    "top", ["<h1>{}</h1><p>{}</p>", "<div class=top><h1>{}</h1><p>{}</p></div>"]
)
def test_keeps_lead_paragraph_when_body_spans_nested_containers(top):
    blocks = [
        generate_text(30, 10),
        generate_text(31, 6),
        *(generate_text(seed, 48) for seed in range(100, 106)),
    ]
    body = render_blocks(
        "<div><div>{}</div></div>",
        [render_blocks("<p>{}</p>", section) for section in (blocks[2:5], blocks[5:])],
    )
    assert article(
        f"<div class=post>{top.format(*blocks)}{body}{COMMENTS_HTML}</div>"
    ) == "\n".join(blocks)


@pytest.mark.parametrize("tag", ["h1", "h2"])
def test_keeps_body_after_long_lead_paragraph(tag):
    blocks = [
        BLOCKS[0],
        generate_text(31, 90),
        *(generate_text(seed, 48) for seed in range(100, 103)),
    ]
    header = f"<div class=top><{tag}>{blocks[0]}</{tag}><p>{blocks[1]}</p></div>"
    assert article(
        f"{header}<div><div>{render_blocks('<p>{}</p>', blocks[2:])}</div></div>{COMMENTS_HTML}"
    ) == "\n".join(blocks)


def test_surge_share_controls_extraction_without_markup_hints():
    page = f"<div><p>{NOTE}</p></div><div><p>{BLOCKS[1]}</p><p>{BLOCKS[3]}</p></div>"
    assert article(page) == f"{BLOCKS[1]}\n{BLOCKS[3]}"
    assert article(page, surge_share=0.1) == f"{NOTE}\n{BLOCKS[1]}\n{BLOCKS[3]}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a &amp;lt; b\n\t&eacute;&#233;&#x1F600; &lt;b&gt; </p>",
            "a &lt; b éé😀 <b>",
        ),
        (
            "<P title='a>b'>un<B>broken</B> 1 < 2 <a href=x>link</a></P>",
            "unbroken 1 < 2 link",
        ),
        ("<p>one<p><a href=x>a link</a><p>two", "one\na link\ntwo"),
        ("<p>before <span class=ad>buy</span>after", "before after"),
        ("no markup", "no markup"),
        ("<p>cut<a href='sh", "cut"),
        ("<p>open<script>var a", "open"),
        ("<nav>only a menu</nav>", ""),
        ("<div class='ad-container'>only an advert</div>", ""),
        (f"<p>&#{'9' * 5000};", "�"),
    ],
    ids=lambda value: value[:16],
)
def test_handles_html_entities_whitespace_and_malformed_markup(page, text):
    assert article(page) == text


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<b></i>",
        "<a b='",
        "<!--",
        "<",
        "<script>",
        "<p class=ad><h1>",
        "<a = ",
    ],
)
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.process_time()
    article(unit * 50_000)
    assert time.process_time() - start_time < 5


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <h1> <td> <br> <nav> <article> < > x".split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_lines(tokens):
    text = article("".join(tokens))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_null_empty_duplicate_and_very_long_pages(spark):
    long_blocks = [generate_text(seed, 40) for seed in range(8000)]
    rows = [
        (1, None),
        (2, ""),
        (None, BODY),
        (None, BODY),
        (3, render_blocks("<p>{}</p>", long_blocks)),
    ]
    pages_df = with_clashing_columns(
        documents(spark, rows, "page_id long, html string")
    )
    actual = [row[0] for row in pages_df.select(main_text(F.col("html"))).collect()]
    assert actual == [
        "",
        "",
        "\n".join(BLOCKS),
        "\n".join(BLOCKS),
        "\n".join(long_blocks),
    ]
    assert pages_df.limit(0).select(main_text(F.col("html"))).collect() == []


def test_sample_page_text_matches_article_element(spark, sample_dir):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    for row in page_texts(spark, sample_dir).join(pages_df, "page_id").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        assert row.text == "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert row.n_chars == len(row.text)
