"""Raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, folder) and works on all that the one before it
kept. ``run`` writes every stage as Parquet under the checkpoint folder and
reads it again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.bpe import encode_documents
from loglens.llm.decontamination import contaminated
from loglens.llm.line_dedup import drop_repeated_lines
from loglens.llm.near_dedup import near_duplicates
from loglens.llm.queries import tokenizer_definition
from loglens.llm.toxicity import toxicity_scores
from loglens.sources.store import checkpointed
from loglens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that are more likely toxic than not."""
    scored = toxicity_scores(docs, read_table(spark, folder, "labels"), F.lit(True))
    return docs.join(scored.filter("predicted = 1").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Later copies of long passages are cut; every document stays."""
    cut = drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies stays."""
    copies = near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that hold a benchmark item."""
    leaks = contaminated(docs, read_table(spark, folder, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests that prove the way back."""
    return encode_documents(docs, tokenizer_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", cut_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return docs
