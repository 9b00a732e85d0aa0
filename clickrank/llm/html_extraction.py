"""Main-text extraction from web pages using a tree-structured model trained on labelled pages.

The model propagates evidence through the DOM. A one-word paragraph is kept if its siblings indicate
that their parent is content, while a long user comment is dropped if its parent is boilerplate.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from clickrank.llm.frames import bounded_sample, with_fields
from clickrank.llm.kernels.arrays import as_lists, slices_by_text_bytes
from clickrank.llm.kernels.content_tree import (
    RUN,
    ContentModel,
    Forest,
    fit_content_model,
)
from clickrank.llm.page_layouts import example_pages
from clickrank.operators.literals import constant_table


def fit_extractor(
    labelled_df: DataFrame,
    max_pages: int = 2_000,
    max_bytes: int = 16 << 20,
    l2_penalty: float = 1.0,
) -> ContentModel:
    """Fit a content model on `labelled_df` (html, main_text), with one block per main_text line.

    Training uses a sample of at most `max_pages` distinct pages and `max_bytes` of HTML. Rows with
    nulls and label lines not found in their page are ignored. A model trained on an empty sample
    keeps every block.
    """
    pages_df = labelled_df.select(
        *[make_valid_utf8(c).alias(c) for c in ("html", "main_text")]
    ).dropna()
    sample = (
        bounded_sample(pages_df, "html", "html", max_pages, max_bytes)
        .toArrow()
        .sort_by("draw")
    )
    forest = Forest(sample["html"].to_pylist())
    return fit_content_model(forest, sample["main_text"].to_pylist(), l2_penalty)


def starter_labels(
    pages_df: DataFrame,
    max_pages: int = 200,
    max_bytes: int = 8 << 20,
    n_layouts: int = 1800,
) -> DataFrame:
    """Bootstrap (html, main_text) training data from unlabelled `pages_df` (page_id, html).

    Samples at most `max_pages` pages and `max_bytes` of HTML. Pages with a single unambiguous
    `<article>` or `<main>` are labelled from that markup, so no label depends on a class or id.
    `n_layouts` synthetic pages are added to cover other layouts.
    """

    @arrow_udf("string")
    def extract_article_text(markup: pa.Array) -> pa.Array:
        texts = Forest(markup.to_pylist()).marked_articles()
        return pa.array([text or None for text in texts], pa.string())

    pages_df = pages_df.select("page_id", "html")
    sample_df = bounded_sample(pages_df, "page_id", "html", max_pages, max_bytes)
    labelled_df = sample_df.select(
        "html", extract_article_text(make_valid_utf8("html")).alias("main_text")
    )
    markup, main_texts = zip(*example_pages(n_layouts))
    return labelled_df.dropna().union(
        constant_table(pages_df.sparkSession, html=markup, main_text=main_texts)
    )


def extract_main_text(pages_df: DataFrame, model: ContentModel) -> DataFrame:
    """Add `text`, extracted from the full `html`, and `marginals`, the P(content) of each block.

    `text` contains the blocks with P(content) >= 0.5, in document order, one per line. Character
    references are decoded and whitespace within a block is collapsed; `<br>` ends a block. Inline
    ads and controls are removed, and scripts, styles and hidden elements are always excluded.
    Unclosed and unmatched tags are tolerated. A null page or a page without text produces an empty
    string.
    """

    @arrow_udf("text string, marginals array<double>")
    def extract(markup: pa.Array) -> pa.Array:
        results = []
        for batch in slices_by_text_bytes(markup, 1 << 19):
            forest = Forest(markup[batch].to_pylist())
            (texts, marginals), runs = model.extract(forest), np.flatnonzero(
                forest.kind == RUN
            )
            columns = {
                "text": pa.array(texts, pa.string()),
                "marginals": as_lists(
                    np.searchsorted(runs, forest.bounds), marginals[runs]
                ),
            }
            results.append(pa.record_batch(columns).to_struct_array())
        return pa.concat_arrays(results)

    return with_fields(pages_df, extract(make_valid_utf8("html")))
