import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkcast.llm import html_extraction, queries
from linkcast.llm.kernels import dom
from linkcast.llm.kernels.tree_crf import Forest, TreeModel
from linkcast.llm.page_layouts import generate_labelled_pages
from tests.llm.support import (
    to_multiset,
    preserves_clashing_columns,
    executed_plan,
    make_text,
    table_rows,
    with_clashing_columns,
)

FIRST = make_text(1, 60)
SECOND = make_text(2, 45)
REMARK = make_text(3, 120)
PAGES = {
    "semantic": f"""<header><h1>Site</h1><nav><a href=/>Home</a> <a href=/b>Blog</a></nav></header>
        <main><article><h1>Title</h1><p>{FIRST}<div class="ad-slot">Buy it now</div><p>{SECOND}
        <section id="comments"><h2>Comments</h2><p>{REMARK}</p></section></article></main>
        <aside><p>{REMARK}</p></aside><footer>&copy; Site</footer>""",
    "classes": f"""<div id="cookieNotice"><p>We use cookies on this site.</p></div>
        <div class="menu"><ul><li><a href=/>Home</a><li><a href=/b>Blog</a></ul></div>
        <div class="post-body"><h1>Title</h1><p>{FIRST}</p><script>f("</p>")</script><p>{SECOND}</p>
        <form><label>Your mail</label><input><button>Send</button></form></div>
        <div class="comments"><div class="comment"><b>Reader</b><p>{REMARK}</p></div></div>""",
    "no hints": f"""<div class="a"><a href=/>Home</a> | <a href=/b>Blog</a> |
        <a href=/c>Shop</a></div>
        <div class="b"><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p></div>
        <div class="c"><ul><li><a href=/1>An older story</a>
        <li><a href=/2>Another one</a></ul></div>
        <div class="d">All rights reserved. <a href=/t>Terms</a></div>""",
    "all in a form": f"""<form id="page"><div><a href=/>Home</a> <a href=/b>Blog</a></div>
        <div class="layout sidebar-right"><div id="main"><h1>Title</h1><p>{FIRST}<p>{SECOND}</div>
        <div class="widget">About us</div></div><div id="footer">Imprint</div></form>""",
    "named by a heading": f"""<nav><a href=/>Home</a></nav><h1>Title</h1><p>{FIRST}<p>{SECOND}
        <section><h2>2 Comments</h2><p>{REMARK}</section><footer>Imprint</footer>""",
    "comments as nested articles": f"""<main><article><h1>Title</h1><p>{FIRST}<p>{SECOND}</p>
        <section>{f"<article><footer>Reader</footer><p>{REMARK}</article>" * 3}</section>""",
    "comments as further articles": f"""<main><article><h1>Title</h1><p>{FIRST}<p>{SECOND}</article>
        <section><h2>Your say</h2>{f"<article><b>Reader</b><p>{REMARK}</article>" * 3}""",
    "a comment list": f"""<div id="content"><div class="post"><h1>Title</h1><p>{FIRST}<p>{SECOND}
        </div><ol class="commentlist"><li><cite>Reader</cite><div class="text"><p>{REMARK}""",
    "long unmarked comments": f"""<div><h1>Title</h1><p>{FIRST}<p>{SECOND}</div>
        <div>{f"<div><b>Reader</b><p>{REMARK}</div>" * 4}</div>""",
    "title in its own box": f"""<div><div><h1>Title</h1></div><div><p>{FIRST}<p>{SECOND}</div></div>
        <div>All rights reserved. <a href=/t>Terms</a></div>""",
    "parted by an advert": f"""<div class="content"><div class="half"><h1>Title</h1><p>{FIRST}</div>
        <div class="ad">Buy it now</div><div class="half"><p>{SECOND}</div></div>""",
    "table": f"""<table><tr><td><a href=/>Home</a><br><a href=/b>Blog</a>
        <td><h1>Title</h1><p>{FIRST}<p>{SECOND}</table><div style="display: none">{REMARK}</div>""",
}


def main_text(page):
    (result,) = html_extraction.general_model().extract(pa.array([page]))
    return result["text"]


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_handwritten_layouts(layout):
    assert main_text(PAGES[layout]) == f"Title\n{FIRST}\n{SECOND}"


def test_decodes_entities_and_collapses_whitespace():
    inner_html = (
        "<p>  Fish &amp;\n chi<b>ps</b><br>caf&eacute; &#x1F600; &lt;p&gt; </p>"
    )
    inner_html += f"<p>{FIRST}<ul><li>a<li>b"
    assert (
        main_text(f"<article>{inner_html}")
        == f"Fish & chips café 😀 <p>\n{FIRST}\na\nb"
    )


def test_block_precision_and_recall_on_unseen_generated_pages():
    n_predicted = n_expected = n_correct = 0
    for page, text in generate_labelled_pages(300, seed=99):
        predicted = set(main_text(page).splitlines())
        expected = set(text.splitlines())
        n_predicted = n_predicted + len(predicted)
        n_expected = n_expected + len(expected)
        n_correct = n_correct + len(predicted & expected)
    assert n_correct / n_predicted > 0.97 and n_correct / n_expected > 0.97


def test_message_passing_matches_brute_force_enumeration():
    vocabulary = {}
    pages = [dom.parse_html("<div><p>a</p>b</div>"), dom.parse_html("c")]
    forest = Forest(
        pages, lambda feature: vocabulary.setdefault(feature, len(vocabulary))
    )
    model = TreeModel(
        vocabulary, np.random.default_rng(0).normal(size=18 + 3 * len(vocabulary))
    )
    n_nodes = len(forest.parent)
    expected = np.zeros((n_nodes, 3))
    for states in map(np.array, product(range(3), repeat=n_nodes)):
        edge_scores = model.edge_weights[
            forest.is_text.astype(int), states[forest.parent], states
        ]
        node_score = model.node_weights[
            forest.features[forest.kind], states[:, None]
        ].sum()
        expected[np.arange(n_nodes), states] += np.exp(
            node_score + edge_scores[forest.depth > 0].sum()
        )
    log_partition, marginals, _ = model.marginals(forest)
    assert log_partition == pytest.approx(np.log(expected[0].sum()))
    assert marginals == pytest.approx(expected / expected[0].sum())


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <! <![ <!-- <? p div li td script a & &# x " = /'.split()
        )
    )
)
def test_returns_string_for_arbitrary_markup(fragments):
    assert isinstance(main_text("".join(fragments)), str)


def test_fit_learns_site_layout_from_labelled_pages(spark):
    def make_labelled_page(seed):
        expected = make_text(f"aside {seed}", 9)
        return (
            f"<article><p>{make_text(seed, 80)}</article><aside>{expected}</aside>",
            expected,
        )

    train_df = spark.createDataFrame(
        [*map(make_labelled_page, range(1, 30)), (None, "x")],
        "html string, text string",
    )
    test_df = spark.createDataFrame(
        [make_labelled_page(77)], "html string, expected string"
    )
    (row,) = html_extraction.extract_main_text(
        test_df, html_extraction.fit(train_df)
    ).collect()
    assert row.text == row.expected
    with pytest.raises(ValueError, match="no labelled pages"):
        html_extraction.fit(train_df.limit(0))


def test_handles_edge_case_pages(spark):
    paragraphs = [make_text(seed, 30) for seed in range(3000)]
    rows = [
        (1, None, ""),
        (None, "", ""),
        (2, "<html><script>x</script>", ""),
        *[(3, PAGES["semantic"], f"Title\n{FIRST}\n{SECOND}")] * 2,
        (4, "<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
        (5, "<div>" * 5000 + FIRST, FIRST),
        (6, FIRST, FIRST),
    ]
    pages = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, html string, text string")
    )
    result = html_extraction.extract_main_text(pages).collect()
    assert to_multiset(
        (row.page_id, row.html, row.text) for row in result
    ) == to_multiset(rows)
    assert preserves_clashing_columns(result)
    assert html_extraction.extract_main_text(pages.limit(0)).collect() == []


def test_extracts_sample_articles_in_single_pass(spark, data_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    result = queries.main_texts(spark, data_dir)
    pages = table_rows(data_dir, "pages", "page_id", "html")
    expected = [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in pages
    ]
    assert executed_plan(result).count("ArrowEvalPython") == 1
    assert to_multiset(
        result.select("page_id", "text", "n_chars").collect()
    ) == to_multiset(expected)
