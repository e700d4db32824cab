"""Corpus queries over whole tables: functions of (spark, folder) with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.bpe import encode_documents
from loglens.llm.collocations import collocations
from loglens.llm.compression import compression_rules
from loglens.llm.context_mixing import text_log_probabilities
from loglens.llm.filter_audit import filter_interactions
from loglens.llm.license_scan import license_notices
from loglens.llm.line_dedup import drop_repeated_lines
from loglens.llm.near_dedup import near_duplicates
from loglens.llm.pseudonyms import pseudonymize
from loglens.llm.rule_ensemble import quality_scores
from loglens.llm.samples import fold
from loglens.llm.source_mixing import mix_sources, words_taken
from loglens.llm.toxicity import toxicity_scores
from loglens.sources.tables import read_table


def tokenizer_definition(path: str | None = None) -> str:
    """JSON of the tokenizer at ``path``, by default word_bpe_49k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near copies for each document, and which one to keep."""
    return near_duplicates(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; fold 1 of 3 is held out from learning."""
    held_out = fold(F.col("doc_id"), 3) == 1
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return quality_scores(docs, labels, ~held_out).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced, under the secret key in PSEUDONYM_KEY; without one, a KeyError."""
    docs = read_table(spark, folder, "documents")
    return pseudonymize(docs, os.environ["PSEUDONYM_KEY"]).select("doc_id", "text", "n_replaced")


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of each document; fold 2 of 7 is held out from learning."""
    scored = text_log_probabilities(read_table(spark, folder, "documents"), fold(F.col("doc_id"), 7) != 2)
    return scored.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document; fold 0 of 5 is held out from learning."""
    held_out = fold(F.col("doc_id"), 5) == 0
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = toxicity_scores(docs, labels, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "toxic_clauses")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text decoded from them."""
    return encode_documents(read_table(spark, folder, "documents"), tokenizer_definition(), with_ids=False)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without later copies of passages of 50 words or more, and which lines were cut."""
    return drop_repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "text", "cuts")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in documents."""
    return license_notices(read_table(spark, folder, "documents"))


def compression_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of each document and whether its compression ratio is that of prose."""
    return compression_rules(read_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return words_taken(mix_sources(read_table(spark, folder, "documents")))


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words of each language."""
    return collocations(read_table(spark, folder, "documents"))


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, for every order of them."""
    return filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
