"""The operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.exact_top import highest_products
from sensorlake.llm.integer_clusters import cluster_vectors
from sensorlake.llm.jaccard_join import similar_groups
from sensorlake.llm.language_id import fit_language_model, predict_language
from sensorlake.llm.neighbours import nearest
from sensorlake.llm.quality_model import fit_quality_model, quality_score
from sensorlake.llm.repeats import remove_repeats
from sensorlake.llm.rows import held_out, table
from sensorlake.llm.secret_scan import find_secrets
from sensorlake.llm.sentencepiece_codec import tokenize_documents
from sensorlake.llm.source_mixing import mix, with_levels
from sensorlake.llm.spot_signatures import near_copies

#: Share of all tokens that a mixture takes, and weights of its tree's nodes; others weigh 1.
MIXTURE_SHARE = 0.8
MIXTURE_WEIGHTS = {"domain": {"short": 1.0, "article": 3.0, "long": 2.0}, "lang": {"en": 4.0, "de": 2.0}}


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids and the text decoded from them."""
    return tokenize_documents(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from two thirds of the documents."""
    docs = table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict_language(docs, model).alias("p")).select("doc_id", "held_out", "p.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts by pattern, all spans, and a digest of the patterns' spans."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    docs = table(spark, data_dir, "documents")
    return docs.select("doc_id", find_secrets(F.col("text")).alias("found")).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "random")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from labels of two thirds of the documents."""
    docs = table(spark, data_dir, "documents")
    model = fit_quality_model(docs, table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies: 85% of runs of four words in common."""
    return similar_groups(table(spark, data_dir, "documents"), size=4, percent=85)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies by fingerprint, wherever they are in the table."""
    return near_copies(table(spark, data_dir, "documents"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that a mixture by form, language and source takes, and how often."""
    return mix(with_levels(table(spark, data_dir, "documents")), MIXTURE_SHARE, MIXTURE_WEIGHTS, epochs=3)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster around one of 40 centroids."""
    return cluster_vectors(table(spark, data_dir, "embeddings"))


def highest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty vectors with the highest inner products with every twentieth vector."""
    return highest_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    cut = remove_repeats(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
