"""From raw documents to balanced shards of a clean training mixture.

``run`` applies the stages in order. Each one reads all that its predecessor
kept, and its result is written before the next begins, so a lost executor
costs no more than the running stage's tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.common import materialized, shared_folder, sized_join
from payrisk.llm.decontamination import benchmark_matches
from payrisk.llm.mixing import mix
from payrisk.llm.queries import LANGUAGE_WEIGHTS
from payrisk.llm.sharding import shard_groups, text_key
from payrisk.llm.simhash import simhash_groups
from payrisk.llm.toxicity import learn_grammar, toxicity

SHARD_BYTES = 128 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score 0.5 or more, by a grammar learned from the folder's labels.

    Null and empty texts stay, and repeated rows share their fate.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return docs.where(toxicity(learn_grammar(docs, labels))("text")["score"] < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of the smallest id of each group of near-copies.

    Rows are told apart by id and text, so another text under a copy's id
    stays. Rows that repeat both are one document. One without an id is kept
    only if no near-copy has an id.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text"))
    rows = docs.select(F.struct("*").alias("doc"), key.alias("doc_id"), "text")
    groups = materialized(simhash_groups(rows.select("doc_id", "text"), shingle=3, bits=2).select("doc_id", "component_id"))
    copies = materialized(groups.where("doc_id <> component_id").select("doc_id").distinct())
    kept = sized_join(rows.select("doc", "doc_id"), copies, "doc_id", "left_anti")
    repeated = materialized(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept.select("doc.*")
    once = sized_join(kept, repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return sized_join(kept, repeated, "doc_id", "left_anti").unionByName(once).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item.

    Rows are told apart by id and text, so one without an id goes too if it
    holds a passage, and another text under the same id stays.
    """
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    leaks = materialized(benchmark_matches(rows.select("doc_id", "text"), benchmark).select("doc_id").distinct())
    return sized_join(rows.select("doc", "doc_id"), leaks, "doc_id", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose documents for the target weights of languages and sources, none twice.

    Texts without words cost nothing and stay; repeated rows are taken or left together.
    """
    return mix(docs, budget_share=0.7, weights=LANGUAGE_WEIGHTS).select(docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's ``shard``, of about ``SHARD_BYTES`` bytes of text. Equal texts, null ones too, share one."""
    keyed = docs.drop("shard").withColumn("text_key", text_key())
    return keyed.join(shard_groups(docs, target_bytes=SHARD_BYTES), "text_key").drop("text_key")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; returns the kept documents with their shard.

    The last result is written with a folder for each shard. A stage's result
    is removed when its successor's is complete.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, folder)
        if number < len(STAGES) - 1:
            kept.write.parquet(f"{out}/{number}")
        else:
            kept.hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(f"{out}/{number}")
        docs = spark.read.schema(kept.schema).parquet(f"{out}/{number}")
        if number:
            done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out}/{number - 1}")
            done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(done, True)
    return docs
