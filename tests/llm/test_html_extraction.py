import html
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from clickrank.llm import queries
from clickrank.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    starter_labels,
)
from clickrank.llm.kernels.content_tree import Forest, sum_product
from clickrank.llm.kernels.dom import parse
from clickrank.llm.page_layouts import STYLES, example_pages
from tests.llm.corpus import LONG_TEXT, index_by_id, stored, table
from tests.llm.handwritten_pages import (
    DEV_TEMPLATES,
    HELD_OUT_TEMPLATES,
    page_and_blocks,
)

# A synthetic news page.
STORY = [
    "Rivers & bridges",
    "The old bridge was closed on Monday after the river rose higher than ever before.",
    "Why?",
    "Engineers say that its piers need weeks of work, and that a ferry will run until then.",
]
COMMENT = (
    "I have crossed that bridge every day for forty years and I cannot believe it. " * 6
)
PAGE = f"""<!doctype html><title>News</title><body class="has-sidebar">
<div id="cookieBar">We use cookies to improve your experience on this site. <a href=/ok>OK</a></div>
<header><h1><a href="/">The Daily</a></h1><p>All the news of the valley</p></header>
<nav><a href="/a">World</a> <a href="/b">Sport</a></nav>
<div class="layout with-sidebar"><{{0}}><h1>Rivers &amp; bridges</h1><p>{STORY[1]}<p>{STORY[2]}
<div class="ad-slot">Buy the boots that everybody in the valley is talking about today.</div>
<p>{STORY[3].replace("a ferry", "a <a href='/ferry'>ferry</a>")}</p></{{1}}>
<section id="comments"><article><p>{COMMENT}</p></article></section>
<aside><h3>About us</h3><p>We are a small team of writers who love this valley.</p></aside></div>
<form><label>Your address</label><button>Send</button></form><footer>&copy; The Daily</footer>"""
TAG_SOUP = st.lists(
    st.sampled_from(
        '< > </ <p> </p> <div> </div> <b> </b> <li> <button> x =" <!-- &'.split()
    )
)


def pages(spark, markups):
    return table(spark, list(enumerate(markups)), page_id=pa.int64(), html=pa.string())


def extract_texts(spark, model, markups):
    return [
        row.text
        for row in extract_main_text(pages(spark, markups), model)
        .orderBy("page_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(starter_labels(pages(spark, [None, ""])))


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p> a\n<b>b</b>c&#x20;&lt;d&gt; &amp;amp; <p>e<br>f",
            ["a bc <d> &amp;", "e", "f"],
        ),
        ("<script>'</p>'</script>a<!-- <p>b -->c<STYLE>p{}</style ><script>d", ["ac"]),
        ("<a title='>' href=\"x>y\">1 < 2</a><svg/> 3<img alt=it's>", ["1 < 2 3"]),
        (
            "<ul><li>a<li>b</ul></div></b>c<table><tr><td>d<td>e",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "a<span hidden>b</span>c<div style='display: none'><p>d</div>e<p",
            ["ac", "e"],
        ),
        ("<p>a <span class=comment>b</span> c", ["a b c"]),
        (f"&#{'9' * 5000};", ["�"]),
    ],
    ids=range(7),
)
def test_parses_text_blocks_from_malformed_html(markup, blocks):
    assert [node.text for node in parse(markup) if node.text] == blocks


@given(TAG_SOUP)
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    nodes = parse("".join(fragments))
    assert all(nodes[node.parent].depth == node.depth - 1 for node in nodes[1:])


@given(st.lists(TAG_SOUP, max_size=3), st.randoms())
def test_subtree_sums_and_masks_match_ancestor_traversal(page_fragments, rng):
    forest = Forest(map("".join, page_fragments))
    marked = np.array([rng.random() < 0.3 for _ in forest.parent], bool)
    totals = marked.astype(int)
    inherited = marked.copy()
    for node in range(len(marked)):
        ancestor = node
        while ancestor != forest.parent[ancestor]:
            ancestor = forest.parent[ancestor]
            totals[ancestor] += marked[node]
            inherited[node] |= marked[ancestor]
    assert (forest.below(marked) == totals).all() and (
        forest.inside(marked) == inherited
    ).all()


def test_marginals_match_brute_force_enumeration():
    forest = Forest(["<div><p>a</p><p>b<br>c</p></div>d", "e"])
    unary, coupling = np.random.default_rng(0).normal(size=(2, len(forest.parent))) * 2
    states = np.array(list(itertools.product([0, 1], repeat=len(unary))))
    edge_states = (
        states * states[:, forest.parent] * (forest.parent != np.arange(len(unary)))
    )
    weights = np.exp(states @ unary + edge_states @ coupling)
    beliefs = sum_product(forest, unary, coupling)
    assert beliefs.log_normaliser == pytest.approx(np.log(weights.sum()))
    assert beliefs.content == pytest.approx(weights @ states / weights.sum())
    assert beliefs.with_parent == pytest.approx(weights @ edge_states / weights.sum())


def test_extracts_article_with_and_without_semantic_markup(spark, model):
    wrappers = [
        ("article", "article"),
        ("div class='entry-content'", "div"),
        ("div class=x7", "div"),
    ]
    assert (
        extract_texts(spark, model, [PAGE.format(*tags) for tags in wrappers])
        == ["\n".join(STORY)] * 3
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<form id=page>{menu}<div><h2>{title}</h2>{story}</div></form>",
        "<div class='page has-sidebar'>{menu}<article><h2>{title}</h2>{story}</article>{aside}",
        "{menu}<main><div class=widget><h1>{title}</h1></div><div class=widget>{story}</div></main>",
        "{menu}<article><h2 id=social-history>{title}</h2>{story}</article>",
        "{menu}<article><h1>{title}</h1>{story}<div><h3>Reader comments (3)</h3>{posts}</article>",
        "{menu}<main><h1>{title}</h1>{story}<h2>Leave a reply</h2>{posts}</main>",
        "{menu}<article><h1>{title}</h1><h4>3 comments</h4>{story}</article>{aside}",
    ],
    ids=range(7),
)
def test_keeps_article_with_misleading_markup_and_drops_unmarked_comments(
    spark, model, layout
):
    markup = layout.format(
        menu="<nav><a href=/a>World</a> <a href=/b>Sport</a></nav>",
        title=html.escape(STORY[0]),
        story="".join(f"<p>{line}</p>" for line in STORY[1:]),
        posts=f"<div><b>Sam</b><p>{COMMENT}</p></div>" * 3,
        aside=f"<aside><p>{COMMENT}</p></aside>",
    )
    assert extract_texts(spark, model, [markup]) == ["\n".join(STORY)]


def test_boilerplate_only_page_yields_empty_text(spark, model):
    markups = [
        "<form><h2>Sign in</h2><label>Your address</label><button>Send</button></form>",
        f"<div id=comments><h2>Comments</h2><p>{COMMENT}</p></div>",
        f"<div class=cookie-notice><p>{COMMENT}</p></div><footer>The Daily</footer>",
        f"<aside><h3>About us</h3><p>{COMMENT}</p></aside>",
    ]
    assert extract_texts(spark, model, markups) == [""] * 4


@pytest.mark.parametrize(
    "markup, lines",
    [
        *[
            (
                f"<section {attribute}>{heading}<p>{STORY[3]}</section>",
                [title, STORY[3]],
            )
            for attribute in (
                "id=side-effects",
                "id=binary-search",
                "id=legal-status",
                "id=discussion",
            )
            for heading, title in (("<h2>Trial</h2>", "Trial"), ("", ""))
        ],
        (f"<h2>Responses</h2><p>{STORY[3]}", ["Responses", STORY[3]]),
        (f"<h2>Related work</h2><p>{STORY[3]}", ["Related work", STORY[3]]),
        (
            "<pre><code><span class=hljs-comment># Add</span> x = 1</code></pre>",
            ["# Add x = 1"],
        ),
        (
            "<p><span class=label>Note:</span> the ferry is free.",
            ["Note: the ferry is free."],
        ),
        (
            "<ul><li><a href=/t>Timetable</a><li><a href=/f>Fares</a></ul>",
            ["Timetable", "Fares"],
        ),
        (
            "<figure><img src=a><figcaption>The ferry</figcaption></figure>",
            ["The ferry"],
        ),
        ("<div class=x9><a href=/t>Post it</a> | <a href=/f>Mail it</a></div>", []),
        (
            "<p>The ferry <span class=ad>Buy boots!</span> is free.",
            ["The ferry is free."],
        ),
        (
            "<p>The ferry <button><i>Book</i> now</button> is free.",
            ["The ferry is free."],
        ),
        (
            "<p><span class=sponsored>Buy the boots that everybody is talking about.</span>",
            [],
        ),
        (f"<div class=newsletter-box><h3>Stay in touch</h3><p>{COMMENT}</div>", []),
    ],
    ids=range(19),
)
def test_boilerplate_keywords_inside_article_depend_on_context(
    spark, model, markup, lines
):
    page = f"<article><h1>Rivers</h1><p>{STORY[1]}</p>{markup}<p>{STORY[1]}</article>"
    expected = "\n".join(filter(None, ["Rivers", STORY[1], *lines, STORY[1]]))
    assert extract_texts(spark, model, [page]) == [expected]


def test_auto_labels_only_pages_with_single_unambiguous_article():
    plain = "<nav>a</nav><article class=post><h1>b</h1><p>c <i>d</i></article>"
    ambiguous = [
        plain.replace("<i>", "<i class=ad>"),
        plain.replace("<p>", "<div>"),
        plain * 2,
    ]
    forest = Forest(
        [plain, *ambiguous, *[PAGE.format(tag, tag) for tag in ("article", "div")]]
    )
    assert forest.marked_articles() == ["b\nc d", *[""] * 5]


def test_learns_site_specific_classes_and_ids_from_labels(spark):
    def make_page(n):
        blocks = [
            f"<p class=ad>story {n} <b id=zork>buy</b> ends",
            f"<p class=blurp>other {n} text",
        ]
        return f"<div>{''.join(blocks[:: n % 2 * 2 - 1])}</div>"

    rows = [(make_page(n), f"story {n} ends") for n in range(20)]
    site_model = fit_extractor(
        table(spark, rows, html=pa.string(), main_text=pa.string())
    )
    assert extract_texts(spark, site_model, [make_page(50), make_page(51)]) == [
        "story 50 ends",
        "story 51 ends",
    ]


def test_extracted_text_matches_brute_force_marginals(spark, model):
    markup = f"<nav><a href=/>Home</a></nav><div><h1>Rivers</h1><p>{STORY[1]}<p class=ad>Buy</div>"
    forest = Forest([markup])
    unary = model.weights[forest.features(forest.read(model.names).hint)].sum(axis=1)
    states = np.array(list(itertools.product([0, 1], repeat=len(unary))))
    pairwise = (states * states[:, forest.parent])[:, 1:] @ model.couplings[
        forest.kind[1:]
    ]
    weights = np.exp(states @ unary + pairwise)
    blocks = [
        block
        for block in zip(forest.texts, weights @ states / weights.sum())
        if block[0]
    ]
    actual = extract_main_text(pages(spark, [markup]), model).first()
    assert actual.marginals == pytest.approx([probability for _, probability in blocks])
    assert actual.text.split("\n") == [
        text for text, probability in blocks if probability >= 0.5
    ]
    assert actual.text == f"Rivers\n{STORY[1]}"


def test_generalises_to_held_out_layouts_of_every_style(spark, model):
    markups, ground_truth = zip(*example_pages(1200, seed=1))
    predictions = extract_texts(spark, model, markups)
    assert (model.couplings > 0).all()
    for offset, style in enumerate(STYLES):
        predicted, expected = (
            {
                (n, line)
                for n in range(offset, 1200, len(STYLES))
                for line in texts[n].split("\n")
            }
            for texts in (predictions, ground_truth)
        )
        assert len(predicted & expected) / len(predicted | expected) > (
            0.95 if style in ("tags", "classes") else 0.88
        )


@pytest.mark.parametrize(
    "layouts, precision, recall",
    [(DEV_TEMPLATES, 0.97, 0.97), (HELD_OUT_TEMPLATES, 0.9, 0.9)],
)
def test_block_precision_and_recall_on_handwritten_pages(
    spark, model, layouts, precision, recall
):
    markups, ground_truth = zip(*map(page_and_blocks, layouts.values()))
    predictions = [text.split("\n") for text in extract_texts(spark, model, markups)]
    true_positives = sum(
        len(set(predicted) & set(expected))
        for predicted, expected in zip(predictions, ground_truth)
    )
    assert true_positives >= precision * sum(
        map(len, predictions)
    ) and true_positives >= recall * sum(map(len, ground_truth))


def test_training_labels_determine_extracted_content(spark):
    markups = [
        f"<article><p>story {n}</p></article><aside><p>note {n}</p></aside>"
        for n in range(30)
    ]
    rows = [
        (markup, f"note {n}\nnot on the page") for n, markup in enumerate(markups[:20])
    ]
    labelled = table(
        spark,
        [*rows, (None, "x"), ("x", None)],
        html=pa.string(),
        main_text=pa.string(),
    )
    assert extract_texts(spark, fit_extractor(labelled), markups[-1:]) == ["note 29"]
    assert extract_texts(spark, fit_extractor(labelled.limit(0)), markups[-1:]) == [
        "story 29\nnote 29"
    ]


def test_handles_edge_case_rows(spark, model):
    deeply_nested = f"<article>{'<div>' * 3000}<p>{STORY[1]}"
    markups = [
        None,
        "",
        "<html><br></html>",
        f"<p>{LONG_TEXT}",
        deeply_nested,
        STORY[3],
        "<article>Hi</article>",
    ]
    assert extract_texts(spark, model, markups) == [
        "",
        "",
        "",
        LONG_TEXT,
        STORY[1],
        STORY[3],
        "Hi",
    ]
    duplicates = pages(spark, [STORY[1]] * 2).withColumns(
        {"page_id": lit(None), "text": lit(1)}
    )
    assert [row.text for row in extract_main_text(duplicates, model).collect()] == [
        STORY[1]
    ] * 2
    assert extract_texts(spark, model, []) == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    actual = index_by_id(queries.page_texts(spark, sample_dir), "page_id")
    for page in stored(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        assert actual[page["page_id"]][1:] == (page["url"], text, len(text))
