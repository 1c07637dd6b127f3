"""Prepare a document corpus for training, stage by stage.

Each stage takes the documents that the one before it kept.  ``run`` stores
every stage's result under the session's shared checkpoint folder, so a lost
executor or a failed stage never repeats the earlier ones.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrilake.llm.decontamination import benchmark_hits, contamination
from nutrilake.llm.line_dedup import drop_repeated_lines
from nutrilake.llm.mixing import mix_sources
from nutrilake.llm.ngram_join import ngram_classes
from nutrilake.llm.quality import ACCEPTED, fit_quality, score_quality
from nutrilake.session import work_dir


# A document that loses more of its words than this to earlier documents is a copy with changes.
MOST_REPEATED = 0.5


def own_columns_kept(stage):
    """A stage that gives further columns of its input back unchanged, whatever the stage calls its own."""

    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aside = {c: f"_kept_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "lang", "source", "n_chars")}
        return stage(spark, docs.withColumnsRenamed(aside), sf_dir).withColumnsRenamed({v: k for k, v in aside.items()})

    return run


@own_columns_kept
def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from all labels, accepts."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).filter(F.col("score") >= ACCEPTED).select(docs.columns)


@own_columns_kept
def drop_seen_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones.

    Documents of which at least MOST_REPEATED is repeated go as a whole: they
    are copies of others, and the lines that were changed would stay as fragments.
    """
    before = F.length(F.regexp_replace("text", r"\s+", ""))
    rest = drop_repeated_lines(docs.withColumn("_size", before))
    rest = rest.filter((F.col("n_removed") == 0) | (before > F.col("_size") * (1 - MOST_REPEATED)))
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text")))
    return rest.select(docs.columns)


@own_columns_kept
def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each class whose runs of five words overlap by 80 percent: the one with the smallest doc_id.

    Rows may share a doc_id or have none; those without come last.  Equal rows count as one.
    """
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.xxhash64(*docs.columns).alias("content"))
    keyed = docs.withColumn("_key", key)
    classes = ngram_classes(keyed.select(F.col("_key").alias("doc_id"), "text"), size=5, percent=80)
    keys = classes.groupBy(F.col("doc_id").alias("_key")).agg(F.count("*").alias("times"), F.min("component_id").alias("least"))
    marked = keys.select("_key", "times", (F.col("_key") == F.col("least")).alias("kept")).filter("times > 1 or not kept").checkpoint()
    single = keyed.join(marked, "_key", "left_anti")
    repeated = keyed.join(marked.filter("kept"), "_key", "left_semi").dropDuplicates(["_key"])
    return single.unionByName(repeated).select(docs.columns)


@own_columns_kept
def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not consist of benchmark passages to a twentieth or more."""
    hits = contamination(benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))
    return hits.filter("not contaminated").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with the number of copies and of words taken."""
    return mix_sources(docs).filter("copies > 0").withColumn("taken", F.col("size") * F.col("copies"))


STAGES = [
    ("quality", keep_good_texts),
    ("lines", drop_seen_lines),
    ("near_duplicates", keep_one_of_each_class),
    ("benchmark", drop_benchmark_copies),
    ("mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder and return the mixed corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
