"""The operators applied to the tables of one folder, with production settings; one function per query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm import byte_bpe, decontamination, embedding_dedup, entropy_difference, packing, page_text, personal_data, quality_model, repeated_passages, simhash, warc_zstd
from rentwise.session import job_dir

SIMHASH_SHINGLE_WORDS = 3
SIMHASH_MAX_DISTANCE = 3
COSINE_THRESHOLD = 0.93


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that people labelled as good and not toxic."""
    return table(spark, folder, "labels").where("quality = 1 AND NOT toxic <=> 1").select("doc_id")


def document_entropy_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by how much more it resembles the trusted documents than the whole corpus."""
    return entropy_difference.entropy_difference(table(spark, folder, "documents"), trusted_documents(spark, folder),
                                                 byte_bpe.rank_file())


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_main_text(table(spark, folder, "pages"))


def accepted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that read like the trusted ones of their language."""
    return quality_model.accepted_documents(table(spark, folder, "documents"), trusted_documents(spark, folder))


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, read them back and list the records."""
    target = job_dir(spark, "page-archives")
    archives = warc_zstd.write_archives(table(spark, folder, "pages"), target)
    return warc_zstd.read_archives(archives, target, with_payload=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri")


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal vectors of one label, with one representative kept per group."""
    return embedding_dedup.embedding_links(table(spark, folder, "embeddings"), COSINE_THRESHOLD)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the bytes they decode to."""
    ranks = byte_bpe.rank_file()
    ids = table(spark, folder, "documents").select("doc_id", byte_bpe.encode("text", ranks).alias("ids"))
    decoded = ids.select("doc_id", "ids", byte_bpe.decode("ids", ranks).alias("decoded"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          byte_bpe.ids_sha256("ids").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with near-equal SimHash fingerprints."""
    groups = simhash.simhash_groups(table(spark, folder, "documents"), SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start, s.end)), ",")

    base = F.filter("spans", lambda s: s.kind < len(personal_data.PATTERNS))

    def counted(number):
        return F.size(F.filter("spans", lambda s: s.kind == number)).cast("long")

    counts = [counted(number).alias(f"n_{kind}") for number, kind in enumerate(personal_data.PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or paraphrased."""
    return decontamination.contaminated_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of what is left."""
    left = repeated_passages.remove_repeated_passages(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which tokens of every document go where in training sequences, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), byte_bpe.rank_file(), {"<|endoftext|>": 50256})
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
