"""From raw documents to token ids: the stages that prepare a corpus for training a language model.

Each stage takes (spark, documents, data root), works on all documents that the stage before it kept, and
returns documents with the same columns; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm import decontaminate, line_dedup, near_dup, pieces, quality
from cellflow.llm.batches import written
from cellflow.llm.queries import piece_model_path
from cellflow.sources.tables import read_table


def keep_fit(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are unfit for training: junk, abuse, and texts without words."""
    return quality.only_fit(docs, quality.fit(docs, read_table(spark, root, "labels")))


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    return line_dedup.remove_repeats(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_dup.one_of_each(docs)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of benchmark items."""
    return decontaminate.remove(docs, read_table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, packed, with their number and the text that they stand for."""
    coded = pieces.encode(docs, piece_model_path())
    return coded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "decoded")


STAGES = [
    ("quality classifier", keep_fit),
    ("line dedup", cut_repeats),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", cut_benchmarks),
    ("subword encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under `root`; each stage's result is written before the next one starts."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), "corpus-" + name.replace(" ", "-"))
    return docs
