"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes (spark, docs, tables_dir) and returns the documents that it keeps, with the
columns of ``documents``; the last one returns their places in training sequences.

Rows without an id, and rows that share one, are documents of their own in every stage. Null and
empty texts are clean and pass all stages. Further columns are kept, whatever their names; only
``n_chars`` follows the text. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm import decontamination, minhash, packing, substring, toxicity
from seriesflow.llm.jobs import default_vocabulary, table
from seriesflow.llm.staging import Stage


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, ``_row``, in the order of doc_id.

    That is the doc_id itself where all ids are filled and unique. Else the rows are sorted,
    those without an id last, and stored with their numbers.
    """
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("n"))
    if ids.where("n > 1 or doc_id is null").isEmpty():
        return docs.withColumn("_row", F.col("doc_id").cast("long"))
    # The random column spreads rows with one id, or none, over many tasks.
    ordered = docs.withColumn("_spread", F.rand(7)).orderBy(F.col("doc_id").asc_nulls_last(), "_spread").drop("_spread")
    return Stage(docs.sparkSession, "numbered").save(ordered.withColumn("_row", F.monotonically_increasing_id()), "documents")


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("_row").alias("doc_id"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the lexicon, learnt from all labels, does not find toxic."""
    lexicon = toxicity.fit_lexicon(docs, table(spark, tables_dir, "labels"))
    # Under names of their own, columns cannot clash with those of the result.
    own = {c: f"kept_{c}" for c in docs.columns}
    scored = toxicity.score_toxicity(docs.select("text", *(F.col(c).alias(k) for c, k in own.items())), lexicon, list(own.values()))
    return scored.where("score < 0.5").select(*(F.col(k).alias(c) for c, k in own.items()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    rows = _numbered(docs)
    kept = minhash.near_duplicates(_texts(rows)).where("kept").select(F.col("doc_id").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that a document with a smaller id has as well."""
    rows = _numbered(docs)
    cut = substring.remove_repeats(_texts(rows)).select(F.col("doc_id").alias("_row"), "text")
    about = rows.drop("text", "n_chars")
    return cut.join(about, "_row").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = _numbered(docs)
    leaks = decontamination.find_leaks(_texts(rows), table(spark, tables_dir, "benchmark")).select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(leaks, "_row", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all remaining documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs, stage = table(spark, tables_dir, "documents"), Stage(spark, "corpus")
    for name, apply in STAGES:
        docs = stage.save(apply(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
