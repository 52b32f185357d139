import html
import re
from random import Random

import numpy as np
import pytest

from matchloom.llm.extraction import extract_main_text, fit_labeller, network
from matchloom.llm.extraction.blocks import HAS_MAIN, MARKED_ASIDE, split_blocks
from matchloom.llm.extraction.labeller import block_features
from matchloom.llm.extraction.layouts import generate_page
from matchloom.llm.tables import read_corpus
from tests.comparing import assert_rows_equal, read_source_rows
from tests.llm.corpus import create_df

SCHEMA = "page_id bigint, url string, html string"

# Synthetic page using a template that does not appear in the sample data.
BLOG_HTML = """<!doctype html><HTML><head><title>Tab</title><script>if (a<b) write("<p>no</p>")</script></head>
<body class="has-sidebar"><div id="cookieBar"><p>We store crumbs to make this site work for you.</p></div>
<header><h1>The Kitchen Gazette</h1><ul><li><a href="/">Home</a><li><a href="/x?a>b">Soups</a></ul></header>
<div class="wrap with-sidebar"><main><article class="tag-cookies"><h2>Fish &amp; chips</h2>
<p>Cut the   potatoes,<b> then</b>
 dry&nbsp;them w<i>e</i>ll.<p>Is 1 < 2? Caf&eacute; &#x41;&#66;.</p><div class="ad-slot">Buy our pans today.</div>
<ul><li>Salt<li>Vinegar</ul><form><label>Your mail</label><input name=m><button>Send</button></form><!-- <p>draft -->
<blockquote>Serve <a href="/hot">hot</a>.</blockquote></article>
<section id="comments"><article><p>I cooked this yesterday and my whole family liked it a lot.</p></article></section>
</main><aside><p>More recipes that you may enjoy on a rainy evening.</p></aside></div><footer>&copy; Nobody</footer>"""
BLOG_TEXT = "Fish & chips\nCut the potatoes, then dry them well.\nIs 1 < 2? Café AB.\nSalt\nVinegar\nServe hot."


@pytest.fixture(scope="module")
def labeller(spark, sample):
    return fit_labeller(read_corpus(spark, sample, "pages").filter("page_id % 2 = 0"))


def test_extracts_article_text_from_sample_pages(spark, sample, labeller):
    expected = []
    for page_id, url, page in read_source_rows(sample, "pages"):
        lines = re.split(
            "</?(?:h1|p|b|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(line).split()) for line in lines if line.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(
        extract_main_text(read_corpus(spark, sample, "pages"), labeller), expected
    )


def test_handles_unseen_template_and_edge_case_pages(spark, labeller):
    lines = [f"Paragraph {i} 🦜" for i in range(5000)]
    cases = [
        (BLOG_HTML, BLOG_TEXT),
        (None, ""),
        ("", ""),
        ("<script>open(", ""),
        ("<nav><a>Only a menu", ""),
    ]
    cases += [
        ("<article><p>" + "<p>".join(lines), "\n".join(lines)),
        ("<div>" * 20_000 + "<article>deep", "deep"),
    ]
    article = "<article><p>The only story on this page.</article>"
    wrapped = [
        f"<form><div>Sign in</div>{article}</form>",
        f"<nav><a>Home</a>{article}",
        f"<main><p>Hot</p>{article}",
    ]
    cases += [(page, "The only story on this page.") for page in wrapped]
    id_cases = [*enumerate(cases), (0, cases[0]), (None, cases[0])]
    result_df = extract_main_text(
        create_df(spark, [(i, None, page) for i, (page, _) in id_cases], SCHEMA),
        labeller,
    )
    assert_rows_equal(
        result_df, [(i, None, text, len(text)) for i, (_, text) in id_cases]
    )


def test_held_out_layouts_are_labelled_with_and_without_semantic_markup(labeller):
    rng = Random(99)
    pages, labels = zip(*(generate_page([], rng) for _ in range(300)))
    is_correct = (
        network.predict_logits(labeller, *block_features(pages)) > 0
    ) == np.concatenate(labels)
    is_marked = np.array(
        [
            bool(block.path & (HAS_MAIN | MARKED_ASIDE))
            for page in pages
            for block in page
        ]
    )
    assert is_correct[is_marked].mean() > 0.999 and is_correct[~is_marked].mean() > 0.9


def test_empty_table(spark):
    assert extract_main_text(create_df(spark, [], SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "junk",
    ["<", "<a ", "<a b='", '<a b="x', "<!--", "<style>", "</b>", "<b>", "&#", "<a ="],
)
def test_repeated_malformed_markup_is_split_in_linear_time(junk):
    assert split_blocks("<p>text</p>" + junk * 50_000)[0].text == "text"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in network.init_weights(5, 3, rng).items()
    }
    features = rng.standard_normal((9, 5))
    bounds = np.array([0, 2, 2, 8, 9])
    labels = rng.integers(2, size=9)

    def compute_loss(name, delta):
        logits = network.predict_logits(
            weights | {name: weights[name] + delta}, features, bounds
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, grad in network.compute_gradients(
        weights, features, bounds, labels
    ).items():
        delta = 1e-6 * rng.standard_normal(grad.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((grad * delta).sum(), rel=1e-4)
