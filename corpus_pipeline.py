"""Clean a document corpus for language-model training and pack it into sequences.

Each stage takes the documents that the stage before it kept, and its result is written
before the next one starts.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm import decontamination, jobs, line_dedup, ngram_join, packing, toxicity
from grantlake.sinks.intermediate import save
from grantlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the lexicon of the labelled documents finds toxic."""
    scored = toxicity.score_toxicity(docs, jobs.learn_toxic_terms(spark, sf_dir))
    return scored.where("toxicity < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each repeated line where it comes first; a document left without any word goes."""
    deduped = line_dedup.remove_repeated_lines(docs)
    emptied = (F.size("removed_lines") > 0) & ~F.col("text").rlike(r"[^\x00-\x20]")
    return deduped.where(~emptied | F.col("text").isNull()).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group that shares most word 5-grams."""
    return ngram_join.keep_one_per_cluster(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of benchmark items; a document that is little else goes."""
    return decontamination.remove_benchmark_spans(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document its place in training sequences."""
    return packing.pack_documents(docs, jobs.CONTEXT_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result of each is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
