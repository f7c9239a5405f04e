"""Corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, tables_dir)``
and returns a DataFrame; every stage but the last returns the columns of
``docs``. ``run`` writes each stage's result to the shared work folder and
starts the next one from there, so a lost executor repeats one stage at most.

Null and empty texts go in the first stage. Repeated rows pass until one document
of each near-duplicate group is kept. Any stage turns an empty table into an empty
result, and columns of ``docs`` may have the names that operators use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgvault.llm import jobs, language, lines, packing, quality, simhash
from pkgvault.session import fresh_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality.judge_quality(docs, jobs.trusted_documents(spark, tables_dir))
    return judged.where("quality.kept").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that labelled ones have; ``lang`` becomes the predicted one."""
    labelled = language.identify_language(docs, language.fit_language_model(docs))
    return labelled.where("language.familiar").select(
        *[F.col("language.lang").alias(c) if c == "lang" else c for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold; ``n_chars`` follows."""
    cleaned = lines.remove_repeated_lines(docs)
    return cleaned.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else c
                            for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group. Rows without an id
    go; of several with one id an arbitrary one stays."""
    groups = simhash.near_duplicates(docs)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences that hold every word of the documents left, a row per piece:
    ``sequence_id``, ``position`` in it, ``doc_id``, ``first_word``, ``n_words``, ``text``."""
    return jobs.pack_apart(docs).join(packing.piece_texts(docs), ["doc_id", "first_word"]).select(
        "sequence_id", "position", "doc_id", "first_word", "n_words", "text")


STAGES = [
    ("quality rules", keep_good_documents),
    ("language identification", keep_known_languages),
    ("line de-duplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
