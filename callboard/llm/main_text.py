"""The main text of web pages: the article without menus, adverts, forms, notices and comments.

A page is cut into flat blocks of text. A decision tree tells from the number of words and the share of
linked words of a block and its two neighbours, and from the elements around it, whether it belongs to the article. The tree is
trained on the small labelled table of ``page_blocks`` and applied as a column expression, so the pages are read once and
not shuffled. Whole pages are read, whatever their length. A NULL or empty page has an empty text, and repeated rows get
equal results. Columns other than ``page_id``, ``url`` and ``html`` are not read."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm.page_blocks import blocks, labelled_blocks

BLOCKS = pa.list_(pa.struct([("text", pa.string()), ("features", pa.list_(pa.float64()))]))

#: Pages handed back to Spark at once.
PAGES_AT_ONCE = 200


def trained_tree(spark: SparkSession, depth: int = 6) -> str:
    """The rules of a tree fitted on the labelled blocks, as text."""
    rows = spark.createDataFrame(list(labelled_blocks()), "features array<double>, label double")
    tree = DecisionTreeClassifier(maxDepth=depth, minInstancesPerNode=5, seed=0)
    return tree.fit(rows.select(array_to_vector("features").alias("features"), "label")).toDebugString


def decision(rules: str, features: Column) -> Column:
    """The tree's answer for an array of features."""
    lines = iter(rules.splitlines()[1:])

    def node() -> Column:
        line = next(lines)
        if "Predict" in line:
            return F.lit(float(line.split(":")[1]) > 0.5)
        feature, limit = re.search(r"feature (\d+) <= ([-\d.E]+)", line).groups()
        low = node()
        next(lines)  # the matching "Else"
        return F.when(features[int(feature)] <= float(limit), low).otherwise(node())

    return node()


def page_blocks(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the blocks of each page with their features."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                rows = batch.slice(start, PAGES_AT_ONCE)
                found = [[{"text": t, "features": f} for t, f in blocks(html or "")] for html in rows["html"].to_pylist()]
                yield pa.RecordBatch.from_arrays([rows["page_id"], rows["url"], pa.array(found, BLOCKS)], names=["page_id", "url", "blocks"])

    kept = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"{kept}, blocks array<struct<text: string, features: array<double>>>")


def main_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, the ``text`` of its article blocks in page order, joined by one space,
    and ``n_chars``."""
    rules = trained_tree(pages.sparkSession)
    article = F.filter("blocks", lambda b: decision(rules, b["features"]))
    return page_blocks(pages).select("page_id", "url", F.array_join(article["text"], " ").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
