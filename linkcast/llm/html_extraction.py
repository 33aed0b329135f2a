"""Extract the main text of web pages using a graphical model over each page's DOM tree."""

from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from linkcast.llm.kernels.tree_crf import EXTRACTION_SCHEMA, TreeModel
from linkcast.llm.page_layouts import generate_labelled_pages


def fit(labelled_pages: DataFrame, max_pages: int = 2000) -> TreeModel:
    """Train a model on rows of ``html`` and its main ``text``, with one block per line.

    Samples at most ``max_pages`` rows by hash. Skips rows with a null in either column, and raises
    an error if no rows remain.
    """
    sample = (
        labelled_pages.select("html", "text").dropna().orderBy(xxhash64("html", "text"))
    )
    return TreeModel.fit(sample.limit(max_pages).collect())


@cache
def general_model(pages: int = 600) -> TreeModel:
    """Return a site-agnostic model trained on synthetic layouts from ``page_layouts``."""
    return TreeModel.fit(generate_labelled_pages(pages))


def extract_main_text(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """Add each page's article as ``text``, with surrounding and embedded boilerplate removed.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Also adds ``n_blocks``, ``n_content_blocks`` and ``confidence``, the marginal
    probability of the page's least certain prediction. Overwrites columns with these four names.

    Each row is processed independently and in full, without a shuffle. Malformed markup is parsed
    on a best-effort basis, and null or empty ``html`` yields empty text.
    """
    model = model or general_model()

    @arrow_udf(EXTRACTION_SCHEMA)
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(list(model.extract(htmls)))

    extracted = extract("html")
    return pages.withColumns(
        {name: extracted[name] for name in extract.returnType.names}
    )
