"""Jobs over a folder of tables: each reads what it needs and returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm import (
    decontamination, language, lexical_search, merkle, minhash, packing, sharding, substring, token_counts, token_files, topk,
    toxicity, warc,
)
from seriesflow.session import new_workspace


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into as few 2048-token training sequences as best fit finds."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), default_vocabulary())


def export_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files in order of doc_id, then list them as read back."""
    folder = new_workspace(spark, "token-export")
    manifest = token_files.write_token_files(table(spark, tables_dir, "documents"), folder, default_vocabulary())
    return token_files.read_token_files(manifest, folder)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then list the records as read back."""
    manifest = warc.write_archives(table(spark, tables_dir, "pages"), new_workspace(spark, "archives"))
    return warc.read_archives(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def shard_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread all documents over 16 shards of near equal bytes, equal texts together."""
    placed = sharding.shard_documents(table(spark, tables_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches among all embeddings for every vector whose id is divisible by 50."""
    return topk.top_k(table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0", 5)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose three-word shingles are 85 percent alike."""
    return minhash.near_duplicates(table(spark, tables_dir, "documents"), shingle=3, percent=85)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat 13-word windows of earlier ones, and what is left."""
    cut = substring.remove_repeats(table(spark, tables_dir, "documents"), 13)
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"^[ \t-\r]+|[ \t-\r]+$", "")
    kept = F.sha2(F.regexp_replace(words, r"[ \t-\r]+", " "), 256)
    return cut.select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))


def _part(doc_id: str, parts: int):
    """A fixed part of the documents, by the checksum of the id in decimal."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents for toxicity with a lexicon learnt from four fifths of the labels."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    lexicon = toxicity.fit_lexicon(docs, labels.where(_part("doc_id", 5) != 0))
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id", (_part("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of all documents, learnt from two thirds of those with a known one."""
    docs = table(spark, tables_dir, "documents")
    model = language.fit_languages(docs.where(_part("doc_id", 3) != 1))
    return language.label_languages(docs, model).select(
        "doc_id", (_part("doc_id", 3) == 1).alias("held_out"), F.coalesce("language", F.lit("und")).alias("lang_pred"), "score"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or paraphrased, and how much of it."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove all documents against one root, and show that deleted line feeds are noticed.

    For half of the documents the proof is checked with a digest of the text without its line feeds.
    """
    docs = table(spark, tables_dir, "documents")
    about = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf, changed = (merkle.row_digest(*about, text) for text in (F.col("text"), F.translate("text", "\n", "")))
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(_part("doc_id", 2) == 0, changed).alias("presented"))
    proven = merkle.prove(leaves, "source", ["doc_id"])
    siblings = F.array_join(F.flatten(F.transform("proof", lambda s: F.array(s["before"], s["after"]))), "")
    folded = merkle.fold(F.coalesce("presented", "leaf"), F.col("proof"))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that rank highest for the words of each benchmark item."""
    return lexical_search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), 50)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of all documents, and which of them are longer than a context of 4096 tokens."""
    counts = token_counts.count_tokens(table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)
