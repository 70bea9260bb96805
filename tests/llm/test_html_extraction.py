"""Tests for HTML main-text extraction. The pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quarterbell.llm import queries
from quarterbell.llm.html_extraction import (
    max_sum_subarray,
    extract_main_text,
    fit_token_weights,
    sample_weakly_labelled_pages,
)
from tests.llm.texts import collect_sorted, prose, table_rows

FIRST = prose(1, 60)
SECOND = prose(2, 40)
OTHER = prose(3, 90)
MENU_HTML = "<ul>" + "<li><a href='/x'>Some link</a>" * 8 + "</ul>"
CASES = {
    "null": (None, ""),
    "empty": ("", ""),
    "no markup": ("just  some\n text < 3", "just some text < 3"),
    "only furniture": (
        f"<nav>{MENU_HTML}</nav><article></article><footer>{OTHER}</footer>",
        "",
    ),
    "references and inline tags": (
        "<ARTICLE><h1>A &amp; B</h1><p>un<b>bro</b>ken&#33; &lt;p&gt;\n\t&eacute;<p>x</ARTICLE>",
        "A & B\nunbroken! <p> é\nx",
    ),
    "hidden parts": (
        f"<title>T</title><script>a='<p>{OTHER}</p>'</script><main><p title='a>b'>{FIRST}"
        f"<!-- <p>{OTHER} --><style>p{{}}</style><p hidden>{OTHER}<p>{SECOND}</main>",
        f"{FIRST}\n{SECOND}",
    ),
    "furniture inside the article": (
        f"<article><p>{FIRST}</p><div class='ad-slot'>Buy now</div><form><label>Mail</label></form>"
        f"<aside>{MENU_HTML}</aside><p>{SECOND}</p><div id=comments><p>{OTHER}</p></div></article>",
        f"{FIRST}\n{SECOND}",
    ),
    "short paragraph after an advert": (
        f"<article><h1>Hi</h1><aside>{MENU_HTML}</aside><p>{FIRST}</p>"
        f"<aside>{MENU_HTML}</aside><p>End.</article>",
        f"Hi\n{FIRST}\nEnd.",
    ),
    "longer comments and an unnamed box": (
        f"<body class='has-sidebar'><article><h1>Title</h1><p>{SECOND}</article>"
        f"<div><p>{OTHER}</div><section class=comment-list><article><p>{OTHER}</article></section>",
        f"Title\n{SECOND}",
    ),
    "no hints at all": (
        f"<div>{MENU_HTML}</div><div><h1>The title</h1><p>{FIRST}</p><p>See <a href=y>this</a>.</p>"
        f"<p>{SECOND}</p></div><div>{MENU_HTML}</div><div>All rights reserved</div>",
        f"The title\n{FIRST}\nSee this.\n{SECOND}",
    ),
    "a form around the whole page": (
        f"<form><nav>{MENU_HTML}</nav><div><h1>The title</h1><p>{FIRST}</p></div></form>",
        f"The title\n{FIRST}",
    ),
    "cut off": (f"<article><p>{FIRST}<p>{SECOND}<a href='x", f"{FIRST}\n{SECOND}"),
    "very long and deep": (
        "<article>" + "<div>a b" * 30_000,
        "\n".join(["a b"] * 30_000),
    ),
    "broken over and over": (
        f"<p>{FIRST} &#{'9' * 5000};" + "<a b='" * 30_000,
        f"{FIRST} �",
    ),
}


def extract_texts(spark, sources, weights):
    rows = [(page_id, None, source, "clash") for page_id, source in enumerate(sources)]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string"
    )
    return [
        row.text
        for row in collect_sorted(extract_main_text(pages_df, weights), "page_id")
    ]


@pytest.fixture(scope="module")
def weights(spark, data_dir):
    return fit_token_weights(
        sample_weakly_labelled_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
    )


@pytest.fixture(scope="module")
def results(spark, weights):
    return dict(
        zip(
            CASES,
            extract_texts(spark, [source for source, _ in CASES.values()], weights),
        )
    )


def get_article_text(source):
    blocks = re.split(
        "</?(?:h1|p|br)>", re.search("(?s)<article>(.*)</article>", source)[1]
    )
    lines = (
        " ".join(html.unescape(re.sub("<.*?>", "", block)).split()) for block in blocks
    )
    return "\n".join(filter(None, lines))


def test_job_extracts_article_text_from_every_page(spark, data_dir):
    rows = collect_sorted(queries.page_texts(spark, data_dir), "page_id")
    for row, page in zip(rows, table_rows(data_dir, "pages"), strict=True):
        text = get_article_text(page["html"])
        assert tuple(row) == (page["page_id"], page["url"], text, len(text))


def test_extracts_articles_without_article_tags(spark, data_root, weights):
    sources = [page["html"] for page in table_rows(data_root / "sf0.1", "pages")[-500:]]
    texts = extract_texts(
        spark, [source.replace("article>", "div>") for source in sources], weights
    )
    assert (
        sum(text == get_article_text(source) for text, source in zip(texts, sources))
        >= 490
    )


@pytest.mark.parametrize("case", CASES)
def test_extracts_expected_text_for_each_layout(results, case):
    assert results[case] == CASES[case][1]


def test_words_score_positive_and_tags_negative(weights):
    assert all((weight > 0) == is_word for (_, _, is_word), weight in weights.items())


def test_training_labels_determine_which_region_is_extracted(spark):
    rows = "".join(f"<tr><td>{prose(seed, 3)}</td></tr>" for seed in range(9))
    items = "".join(f"<dl><dd>{prose(seed, 3)}</dd></dl>" for seed in range(10, 19))
    source = f"<table>{rows}</table>{'<div></div>' * 30}{items}"
    for seeds in (range(9), range(10, 19)):
        text = "\n".join(prose(seed, 3) for seed in seeds)
        training_rows = [(source, text)] * 20 + [(None, text), (source, None)]
        weights = fit_token_weights(
            spark.createDataFrame(training_rows, ["html", "main_text"])
        )
        assert extract_texts(spark, [source], weights) == [text]


@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_sum_subarray_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[i] for i in max_sum_subarray(scores)) == max_sum
