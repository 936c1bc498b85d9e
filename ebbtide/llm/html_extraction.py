"""Extract the main text of web pages using a decision tree over shallow text block features.

The features are the word counts and link densities of a block and its two neighbours (Kohlschütter et al., "Boilerplate
Detection using Shallow Text Features", 2010). These cannot distinguish user comments from the article, so the tree also
uses the page region inferred from the enclosing elements. It is trained with Spark ML, and extraction is a single pass
with no shuffle.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.columns import text_or_empty
from ebbtide.llm.html_blocks import FEATURES, block_features, extract_text_blocks
from ebbtide.llm.html_examples import example_pages
from ebbtide.sources.schemas import require_columns
from ebbtide.sources.tables import create_small_table


def labelled_blocks(
    spark: SparkSession, pages: Iterable[tuple[str, str]] | None = None
) -> DataFrame:
    """Build a training DataFrame of `FEATURES` and `is_content` from (page HTML, main content HTML) pairs."""
    rows = []
    for html, content_html in example_pages() if pages is None else pages:
        blocks, content_texts = extract_text_blocks(html), {
            block.text for block in extract_text_blocks(content_html)
        }
        rows += [
            (*map(float, row), block.text in content_texts)
            for block, row in zip(blocks, block_features(blocks))
        ]
    return create_small_table(
        spark,
        rows,
        ", ".join([*[f"{name} double" for name in FEATURES], "is_content boolean"]),
    )


@dataclass(frozen=True)
class BlockTree:
    """A decision tree node. `branches` holds the (<= threshold, > threshold) children and is empty for a leaf."""

    is_content: bool
    feature: int = 0
    threshold: float = 0.0
    branches: tuple["BlockTree", ...] = ()

    def accepts(self, features: Sequence[float]) -> bool:
        node = self
        while node.branches:
            node = node.branches[features[node.feature] > node.threshold]
        return node.is_content

    def main_text(self, html: str) -> str:
        blocks = extract_text_blocks(html)
        return " ".join(
            block.text
            for block, row in zip(blocks, block_features(blocks))
            if self.accepts(row)
        )


def train_block_tree(
    labelled_df: DataFrame, max_depth: int = 9, min_leaf_blocks: int = 8
) -> BlockTree:
    """Train on a DataFrame with the `labelled_blocks` schema. Drop rows with nulls and raise if no rows remain."""
    require_columns(labelled_df, [*FEATURES, "is_content"], "the labelled blocks")
    training_df = labelled_df.select(
        *FEATURES, F.col("is_content").cast("double").alias("label")
    ).dropna()
    if training_df.isEmpty():
        raise ValueError("there are no labelled blocks to learn from")
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=min_leaf_blocks, seed=0
    )
    model = classifier.fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            training_df
        )
    )
    return _to_block_tree(model._java_obj.rootNode())


def extract_main_text(pages_df: DataFrame, tree: BlockTree) -> DataFrame:
    """Add `text`, the space-joined content blocks of the full `html` column, and its length `n_chars`.

    Null HTML is treated as empty, and pages without content get an empty string. Malformed markup is parsed on a
    best-effort basis. Rows are processed independently and are not deduplicated. Existing `text` and `n_chars` columns
    are overwritten; other columns pass through. Empty input produces empty output.
    """
    require_columns(pages_df, ["html"], "the pages")

    @F.arrow_udf("string")
    def extract_text(htmls: pa.Array) -> pa.Array:
        return pa.array((tree.main_text(html.as_py()) for html in htmls), pa.string())

    extracted_df = pages_df.withColumn(
        "text", extract_text(F.make_valid_utf8(text_or_empty("html")))
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def _to_block_tree(node) -> BlockTree:
    """Convert a Spark ML tree to a `BlockTree`, so a page can be parsed and its blocks classified in the same task."""
    if node.numDescendants() == 0:
        return BlockTree(node.prediction() == 1)
    branches = _to_block_tree(node.leftChild()), _to_block_tree(node.rightChild())
    return BlockTree(
        node.prediction() == 1,
        node.split().featureIndex(),
        node.split().threshold(),
        branches,
    )
