"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from airlens.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    fit_content_model,
)
from tests.compare import to_records
from tests.llm.samples import generate_text, table, with_clashing_columns

NAV_LINKS_HTML = "<ul>" + "<li><a href='/'>Other page</a></li>" * 6 + "</ul>"


def pages(htmls):
    return with_clashing_columns(table("page_id long, html string", enumerate(htmls)))


def page(seed, container):
    """Return the HTML and article text of a page whose boilerplate has no class or ID hints."""
    rng = random.Random(seed)
    title, *body = [
        generate_text(seed * 9 + n, rng.choice([2, 6, 25, 60]) if n else 5)
        for n in range(6)
    ]
    body[2] = generate_text(seed, 40)
    article = f"<h1>{title}</h1>" + "".join(f"<p>{block}</p>" for block in body)
    header = f"<div>{NAV_LINKS_HTML}</div><div><div><span>{generate_text(1, 4)}</span></div></div>"
    footer = f"<div><div>{generate_text(2, 12)}</div>{NAV_LINKS_HTML}</div>"
    html = f"<html><body>{header}<{container}>{article}</{container}>{footer}</body></html>"
    return html, "\n".join([title, *body])


@pytest.fixture(scope="module")
def model():
    return fit_content_model(
        pages([page(seed, "article")[0] for seed in range(40)] + [None, ""])
    )


def extract_texts(htmls, model):
    rows = to_records(extract_main_text(pages(htmls).withColumn("text", lit(1)), model))
    return [row["text"] for row in sorted(rows, key=lambda row: row["page_id"])]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(-9, 9), max_size=30))
def test_max_subarray_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[find_max_subarray(scores)]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


def test_model_trained_on_semantic_markup_generalizes_to_other_containers(model):
    htmls, texts = zip(*map(page, range(50, 110), ["article", "div", "main"] * 20))
    assert extract_texts(htmls, model) == list(texts)


def test_training_on_labeled_articles_overrides_misleading_markup(model):
    def make_table_layout_page(seed):
        notice = generate_text(seed, 80)
        article_text = generate_text(seed + 500, 30)
        return (
            f"<article><p>{notice}</p></article><table><tr><td>{article_text}</table>",
            article_text,
        )

    rows = [(page_id, *make_table_layout_page(page_id)) for page_id in range(20)]
    labeled_df = table("page_id long, html string, story string", rows)
    html, article_text = make_table_layout_page(99)
    assert extract_texts(
        [html], fit_content_model(labeled_df, article_col="story")
    ) == [article_text]
    assert extract_texts([html], model) != [article_text]


def test_removes_boilerplate_inside_and_outside_article(model):
    html = f"""<!DOCTYPE html><head><title>Tab</title><script>x = "</p><article>no"</script></head>
    <body class="has-sidebar"><form><header><h1>Site</h1></header>
    <div id="cookieNotice">{generate_text(1, 300)}</div><aside><article>{generate_text(2, 300)}</article></aside>
    <main><p>Teaser</p><article class="post tag-social"><header><h1>Fish &amp;
      chips</h1></header><!-- <p>gone</p> --><p>One <a href="/" title="a > b">li</a><b>nk</b>.
    <div class="ad">Buy</div><p class="share">Share it<p>caf&eacute;&nbsp;&#8364;5 &lt;b&gt;<br>Next
    <p hidden>Unseen</p><style>p {{}}</style><ul><li>A<li class="promo">B<li>C</ul>
    <section id="comments"><article><p>{generate_text(3, 900)}</p></article></section>
    </article></main><footer>Imprint</footer></form>"""
    assert extract_texts([html], model) == [
        "Fish & chips\nOne link.\ncafé €5 <b>\nNext\nA\nC"
    ]


def test_detects_boilerplate_containers_by_leading_heading(model):
    article_text = generate_text(1, 40)
    comment_text = generate_text(2, 200)

    def make_page_with_container(heading):
        container = f"<div>\n<h3>{heading}</h3><p>{comment_text}</p></div>"
        return f"<div><h1>Our title</h1><p>{article_text}</p></div>{container}"

    boilerplate_headings = [
        "Comments",
        "<b>12</b> Responses",
        "Comments (3)",
        "Related\n posts:",
    ]
    assert (
        extract_texts(map(make_page_with_container, boilerplate_headings), model)
        == [f"Our title\n{article_text}"] * 4
    )
    section = f"<div><p>{article_text}</p><h2>Comments</h2><p>{comment_text}</p></div>"
    assert extract_texts(
        [make_page_with_container("Comments on the draft"), section], model
    ) == [
        f"Our title\n{article_text}\nComments on the draft\n{comment_text}",
        f"{article_text}\nComments\n{comment_text}",
    ]


def test_extracts_article_from_wrapper_with_misleading_class_or_id(model):
    article_text = generate_text(1, 60)
    sidebar = f'<div class="sidebar"><p>{generate_text(2, 300)}</p></div>'
    article = '<div class="story-header"><h1>Our own long title of eight words here</h1></div>'
    article += f"<p>{article_text}</p>"
    cookie_notice = (
        f'<div class="cookie-wall"><h1>Privacy</h1><p>{generate_text(3, 900)}</p></div>'
    )
    wrapped_pages = [
        f'<div class="content-sidebar-wrap"><article>{article}</article>{sidebar}</div>',
        f'<div id="nav-pusher"><div class="right-rail"><div>{article}</div>{sidebar}</div></div>',
        f"<div>{article}</div>{cookie_notice}",
    ]
    assert (
        extract_texts(wrapped_pages, model)
        == [f"Our own long title of eight words here\n{article_text}"] * 3
    )
    masthead = '<div class="masthead"><h1>Site</h1>{}</div>'
    masthead_pages = [
        masthead.format("Our motto") + f"<p>{article_text}</p>",
        masthead.format(""),
    ]
    assert extract_texts(masthead_pages, model) == [article_text, ""]


def test_handles_edge_case_pages(model):
    paragraphs = [generate_text(n, 20) for n in range(20_000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>Only a menu</nav>", ""),
        ("no  markup", "no markup"),
        ("no  markup", "no markup"),
        ("</b></div><article><p>cut <i>off<a href='", "cut off"),
        ("<article><p>one</p></article><hr><article><p>two</p></article>", "one"),
        ("<p>a <![broken[ x ]]><![if IE]>b<![ ]></p>", "a b"),
        (
            f"<article><h1>Lead</h1></article><article><p>{generate_text(1, 90)}</p></article>",
            "Lead",
        ),
        (
            f"<main>{NAV_LINKS_HTML}<h1><a>Up</a></h1><p>See <a>this page</a></p>{NAV_LINKS_HTML}",
            "Up\nSee this page",
        ),
        (
            '<div class="commentary">Ours</div><div id="commentlist">Not our words</div>',
            "Ours",
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    assert extract_texts([html for html, _ in cases], model) == [
        text for _, text in cases
    ]


def test_uses_default_weights_without_labeled_pages():
    untrained_model = fit_content_model(pages([]))
    assert extract_texts(
        [f"{NAV_LINKS_HTML}<p>{generate_text(1, 50)}</p>{NAV_LINKS_HTML}"],
        untrained_model,
    ) == [generate_text(1, 50)]
    assert extract_texts([], untrained_model) == []
