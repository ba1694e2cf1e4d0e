"""Tests for main text extraction on synthetic HTML pages and the sample dataset."""

from __future__ import annotations

import html
import random
import re

from hypothesis import given
from hypothesis import strategies as st

from gridtide.llm.main_text import (
    INITIAL_WEIGHTS,
    find_max_subarray,
    extract_main_text,
    fit_weights,
    label_by_markup,
)
from gridtide.llm.markup import TokenKind
from gridtide.llm.queries import page_texts, read_table
from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    generate_prose,
    read_sample_column,
)


def extract_texts(spark, pages, weights=INITIAL_WEIGHTS):
    return [
        row["text"]
        for row in collect_sorted_by_id(
            extract_main_text(documents(spark, pages), weights, html="text")
        )
    ]


def reference_article_text(page):
    blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
    return "\n".join(
        " ".join(html.unescape(block).split()) for block in blocks if block.strip()
    )


def generate_non_semantic_page(seed):
    """Return an HTML page without semantic tags or attributes, along with its expected main text."""
    rng = random.Random(seed)
    blocks = [
        generate_prose(rng.randrange(10**9), rng.choice([1, 2, 30, 80])) + "."
        for _ in range(4)
    ]
    blocks.insert(2, generate_prose(seed, 60))
    links = "".join(
        f"<li><a href='/{n}'>{generate_prose(n, 3)}</a></li>" for n in range(6)
    )
    article = "".join(f"<p><span><b>{block}</b></span></p>" for block in blocks)
    boilerplate = (
        f"<div><div><p>{generate_prose(-seed, rng.randrange(5, 25))}</p></div></div>"
    )
    return (
        f"<body><div><ul>{links}</ul></div>{boilerplate}<div>{article}</div>{boilerplate}</body>",
        "\n".join(blocks),
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[slice(*find_max_subarray(scores))]) == max(sums)


def test_removes_boilerplate_and_markup(spark):
    paragraph = generate_prose(1, 40)
    page = f"""<!DOCTYPE html><head><title>Site</title><style>p {{}}</style><SCRIPT>x = "</p><p>no"</SCRIPT></head>
        <body class="has-sidebar"><header><p>{paragraph}</p></header><div id="cookie-notice">{paragraph}</div>
        <main><article><header><h1>Caf&eacute; &amp;\n  tea</h1></header><!-- <p>no</p> -->
        <p><a href="/x?a>b">Link</a> fir<b>st</b>, 1 < 2 &#x1F600;&nbsp;{paragraph}<br>next line
        <p class=ad>Buy now<p>{paragraph}<form><input value="no">Subscribe</form><ul><li>one two<li>three four</ul>
        <section class="comments"><p>{paragraph}</p></section></article><div><p>{paragraph}</p></div></main>
        <aside>{paragraph}</aside><footer>{paragraph}"""
    expected = f"Café & tea\nLink first, 1 < 2 😀 {paragraph}\nnext line\n{paragraph}\none two\nthree four"
    assert extract_texts(spark, [page]) == [expected]


def test_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "bare  text</div> here <a href='": "bare text here",
        "<div class=content-sidebar><article>wrapped</article><p class=commentList>no": "wrapped",
        "<form><nav>menu</nav><h1>All in</h1><p>one form</form>": "All in\none form",
        "<div>a b</div><center>c d</center>": "a b",
        "<div>a b</div><div>c d</div>": "a b\nc d",
        "<div>" * 20_000 + "deep" + "</p>" * 20_000: "deep",
        "x &#" + "9" * 5000 + ";": "x �",
        f"<p>{generate_prose(1, 20)}"
        * 10_000: "\n".join([generate_prose(1, 20)] * 10_000),
    }
    assert extract_texts(spark, list(cases)) == list(cases.values())


def test_fitted_weights_outperform_initial_weights_on_held_out_pages(spark):
    training_rows = [
        *map(generate_non_semantic_page, range(1, 150)),
        (None, "lost"),
        ("<p>unlabelled", None),
    ]
    weights = fit_weights(
        spark.createDataFrame(training_rows, "html string, main_text string")
    )
    assert all((weights[kind] > 0) == kind.name.endswith("WORD") for kind in TokenKind)
    pages, texts = zip(*map(generate_non_semantic_page, range(1000, 1100)))
    n_correct_initial, n_correct_fitted = (
        sum(map(str.__eq__, extract_texts(spark, pages, w), texts))
        for w in (INITIAL_WEIGHTS, weights)
    )
    assert n_correct_initial < 60 and n_correct_fitted >= 97


def test_empty_training_set_returns_initial_weights(spark):
    assert (
        fit_weights(label_by_markup(documents(spark, []), "text"), html="text")
        == INITIAL_WEIGHTS
    )


def test_extracts_article_text_from_sample_pages(spark, medium_data):
    rows = page_texts(spark, medium_data).toArrow().sort_by("page_id").to_pylist()
    for row, page in zip(
        rows, read_sample_column(medium_data, "pages", "html"), strict=True
    ):
        assert (row["text"], row["n_chars"]) == (
            reference_article_text(page),
            len(reference_article_text(page)),
        )


def test_weights_fitted_on_semantic_pages_generalize_to_non_semantic_pages(
    spark, small_data, medium_data
):
    weights = fit_weights(label_by_markup(read_table(spark, small_data, "pages")))
    pages = read_sample_column(medium_data, "pages", "html")
    non_semantic_pages = [
        re.sub(r'<(/?)(article|nav|footer|div class="ad")>', r"<\1div>", page)
        for page in pages
    ]
    assert sum(
        map(
            str.__eq__,
            extract_texts(spark, non_semantic_pages, weights),
            map(reference_article_text, pages),
        )
    ) >= 0.95 * len(pages)
    split_article_html = f"<div>{generate_prose(1, 9)}</div><div><div class=x>{generate_prose(2, 30)}</div><aside>no</aside><div class=x>The end"
    assert extract_texts(spark, [f"{split_article_html}</div></div>"], weights) == [
        f"{generate_prose(2, 30)}\nThe end"
    ]
