"""The corpus operators applied to a folder of tables.

Each function takes a session and the folder, reads the whole tables it names,
and returns the operator's full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.decontamination import benchmark_matches
from payrisk.llm.embeddings import embedding_groups
from payrisk.llm.exactdedup import exact_duplicates
from payrisk.llm.language import language, learn_centroids
from payrisk.llm.linededup import remove_boilerplate
from payrisk.llm.mixing import mix
from payrisk.llm.resampling import resample
from payrisk.llm.sharding import shard_documents
from payrisk.llm.simhash import simhash_groups
from payrisk.llm.toxicity import learn_grammar, toxicity

#: Relative weights of languages in the mixture; others weigh 1.
LANGUAGE_WEIGHTS = {"lang": {"en": 4, "de": 2, "fr": 2}}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(folds: int) -> Column:
    """Fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of equal label, at a cosine of 0.93 or more."""
    return embedding_groups(read(spark, folder, "embeddings"), 0.93)


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose fingerprints of three-word shingles differ by at most two bits."""
    return simhash_groups(read(spark, folder, "documents"), shingle=3, bits=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold(4) == 2
    of = language(learn_centroids(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), of("text").alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    of = toxicity(learn_grammar(docs, read(spark, folder, "labels").where(fold(5) != 0)))
    return docs.select("doc_id", (fold(5) == 0).alias("held_out"), of("text").alias("p")).select(
        "doc_id", "held_out", "p.score", (F.col("p.score") >= 0.5).cast("int").alias("predicted"),
        *(F.col(f"p.{k}") for k in ("threat", "aimed", "plain", "reported", "negated")),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents for a mixture with half its tokens in English, in each form of text."""
    return mix(read(spark, folder, "documents"), budget_share=0.7, weights=LANGUAGE_WEIGHTS)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal size."""
    return shard_documents(read(spark, folder, "documents"), shards=8)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that eight or more sources share."""
    return remove_boilerplate(read(spark, folder, "documents"), sites=8)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts, and the one of each group that stays."""
    return exact_duplicates(read(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A twentieth of the documents, drawn to read like the benchmark."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
