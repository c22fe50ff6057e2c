"""The corpus operations over the tables under a data root, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm import (
    decontaminate,
    hard_negatives,
    hidden_markov,
    langid,
    line_dedup,
    near_dup,
    neighbours,
    pieces,
    quality,
    secret_scan,
    token_files,
    warc,
    whitening,
)
from cellflow.llm.batches import fold, written
from cellflow.llm.vectors import finite, scaled
from cellflow.sources.storage import run_folder
from cellflow.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
COMPONENTS = 32


def piece_model_path() -> str:
    """The subword model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled documents of three folds in four."""
    docs = read_table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = langid.fit(docs.where(~held_out))
    return langid.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Whether each document is fit for training, and with what probability."""
    docs = read_table(spark, root, "documents")
    return quality.score(docs, quality.fit(docs, read_table(spark, root, "labels")))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document by word frequencies and by a hidden Markov model, learned from four folds in five."""
    docs = read_table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 5) == 1
    learned = docs.where(~held_out)
    counts = written(hidden_markov.count_words(learned), "word-counts")
    words = hidden_markov.know_words(counts)
    scored = hidden_markov.score(docs, counts, words, hidden_markov.train(learned, words))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """The text of every document without the passages that an earlier one holds."""
    return line_dedup.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates of every document, named by its smallest id."""
    return near_dup.find(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return neighbours.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per kind, all spans, and a digest of those of the first three kinds."""
    found = secret_scan.scan(read_table(spark, root, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", of("assign"), of("access"), of("hex"),
        F.sha2(listed(F.filter("spans", lambda s: s.kind != "checked")), 256).alias("base_sha256"),
        listed("spans").alias("spans"), of("checked"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to subword ids and decoded again: the number of ids, and digests of ids and text."""
    coded = pieces.encode(read_table(spark, root, "documents"), piece_model_path())
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item, and the items found."""
    found = decontaminate.scan(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to packed web archives and read back from them by range."""
    manifest = warc.write(read_table(spark, root, "pages"), run_folder(spark, "archives"))
    return warc.read(spark, manifest, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_ids(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document written to packed files and read back: their place, number and checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    manifest = token_files.write(read_table(spark, root, "documents"), run_folder(spark, "token-ids"), tokenizer, END_ID)
    return token_files.read(spark, manifest).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                                    F.crc32("ids").alias("ids_crc32"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector on the leading principal components, scaled to unit variance: a row per component."""
    vectors = finite(read_table(spark, root, "embeddings"), "embedding").select("vec_id", scaled("embedding", 64, 1_000_000).alias("x"))
    model = whitening.fit(vectors, "x", COMPONENTS)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    whitened = whitening.whiten(vectors, "x", model)
    error = whitening.identity_error(whitened, model)
    shares = F.array(*[F.lit(float(share)) for share in model.variances / model.total_variance]) if len(model.variances) else F.array().cast("array<double>")
    rows = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"),
                       "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def hard_negative_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The hardest negatives of every hundredth vector beside each of its five nearest positives; a seventh of the labels are moved on by one."""
    vectors = finite(read_table(spark, root, "embeddings"), "embedding")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.select("vec_id", label.alias("label"), scaled("embedding", 256).alias("vector")), F.col("vec_id") % 100 == 0)
