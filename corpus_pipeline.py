"""Clean a corpus for language-model training, from raw documents to token ids.

Each stage takes (spark, documents, table folder) and works on all that the stage before it kept.  A document is known
by its id: rows without one are dropped, and of rows that share one, the near-duplicate stage keeps one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm import byte_bpe
from rentwise.llm.common import written
from rentwise.llm.decontamination import contaminated_documents
from rentwise.llm.personal_data import find_personal_data, sanitise
from rentwise.llm.quality_model import accepted_documents
from rentwise.llm.queries import SIMHASH_MAX_DISTANCE, SIMHASH_SHINGLE_WORDS, table, trusted_documents
from rentwise.llm.simhash import simhash_groups


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not read like the trusted ones of their language."""
    accepted = accepted_documents(docs, trusted_documents(spark, sf_dir)).select("doc_id")
    return docs.join(accepted.hint("merge"), "doc_id", "left_semi")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of every group of near copies."""
    groups = simhash_groups(docs, SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE)
    kept = docs.join(groups.where("doc_id = component_id").select("doc_id").hint("merge"), "doc_id", "left_semi")
    return kept.dropDuplicates(["doc_id"]).select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, copied or paraphrased."""
    leaks = contaminated_documents(docs, table(spark, sf_dir, "benchmark")).select("doc_id")
    return docs.where("doc_id IS NOT NULL").join(leaks.hint("merge"), "doc_id", "left_anti")


def sanitise_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and the terms that disclose it, in every text."""
    found = find_personal_data(docs).select(F.col("doc_id").alias("found_id"), F.col("spans").alias("found_spans")).dropDuplicates(["found_id"])
    clean = docs.join(found.hint("merge"), F.col("doc_id") == F.col("found_id")).withColumn("text", sanitise("text", "found_spans"))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text."""
    ranks = byte_bpe.rank_file()
    tokens = docs.select("doc_id", "lang", "source", "text", byte_bpe.encode("text", ranks).alias("ids"))
    exact = byte_bpe.decode("ids", ranks) == F.coalesce("text", F.lit("")).cast("binary")
    return tokens.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"), exact.alias("decodes_exactly"))


STAGES = [
    ("quality filter", keep_good_text),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", sanitise_personal_data),
    ("token ids", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; what each keeps is written before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
