"""Corpus jobs: each takes ``(spark, tables_dir)``, applies one operator with
production settings to its whole table and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgvault.llm import (
    archives,
    backoff,
    bpe,
    language,
    lines,
    minhash,
    packing,
    phrases,
    quality,
    simhash,
    toxicity,
    urls,
    vectors,
    whitening,
)
from pkgvault.llm.texts import words
from pkgvault.session import fresh_path, ship_package

#: Which hosts and sections to crawl, whatever their addresses contain.
URL_RULES = [
    urls.UrlRule("allow", "com", "/"),
    urls.UrlRule("block", "example.com", "/en/"),
    urls.UrlRule("allow", "www.example.com", "/en/"),
    urls.UrlRule("block", "net", "/es/"),
    urls.UrlRule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of documents labelled good and not toxic."""
    return _table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from a model that never saw the held-out
    quarter of the documents."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = language.fit_language_model(docs.where("not held_out"))
    return language.identify_language(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"), F.col("language.shares").alias("shares"),
        F.col("language.familiar").alias("familiar"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality facts and verdict of every document."""
    return quality.judge_quality(
        _table(spark, tables_dir, "documents").select("doc_id", "text"),
        trusted_documents(spark, tables_dir)).select("doc_id", "quality.*")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents hold; ``n_chars``
    follows."""
    return lines.remove_repeated_lines(_table(spark, tables_dir, "documents")).withColumn(
        "n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's encoding and decoding."""
    return bpe.encode_texts(_table(spark, tables_dir, "documents"), with_ids=False)


def pack_apart(docs: DataFrame) -> DataFrame:
    """Training sequences that hold every word of ``docs``; copies and near copies never
    share one. Sizes and keys of the documents are written once, as packing reads them twice."""
    spark = docs.sparkSession
    ship_package(spark)
    split = docs.select("doc_id", "source", words(F.lower("text")).alias("w"))
    items = split.select(
        "doc_id", "source", F.size("w").alias("n_words"),
        minhash.keys_of_words(F.transform("w", lambda w: F.xxhash64(w))).alias("duplicate_group"))
    path = fresh_path(spark, "document-sizes")
    items.write.parquet(path)
    return packing.pack_documents(spark.read.schema(items.schema).parquet(path))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences packed from every document."""
    return pack_apart(_table(spark, tables_dir, "documents"))


def most_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    scaled = _table(spark, tables_dir, "embeddings").select(
        "vec_id", vectors.whole_number_vector(F.col("embedding")).alias("vector"))
    return vectors.top_inner_products(scaled, F.col("vec_id") % 20 == 0, 20)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page, by its address alone."""
    return urls.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"),
                           URL_RULES).select("page_id", "judged.*")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document against counts of the whole corpus."""
    return backoff.score_documents(_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding."""
    whole = vectors.whole_number_vector(F.col("embedding"))
    return whitening.whiten_vectors(_table(spark, tables_dir, "embeddings").select(
        "vec_id", F.transform(whole, lambda x: x + 1_000_000).alias("vector")))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return phrases.mine_phrases(_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the labels of the
    held-out third of the documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = _table(spark, tables_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    model = toxicity.fit_toxicity_model(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.tag_toxicity(docs, model).select(
        "doc_id", "held_out", "toxicity.score", F.col("toxicity.toxic").cast("int").alias("predicted"),
        "toxicity.n_toxic", "toxicity.spans")


def archived_pages(spark: SparkSession, arc_path: str) -> DataFrame:
    """Payload, digest and record type of every page in the ARC files under ``arc_path``,
    after conversion to WARC. A page's id is in the HTTP header field ``X-Page-Id``."""
    path = fresh_path(spark, "warc")
    page_id = lambda header: F.regexp_extract(F.col(header).cast("string"), r"X-Page-Id: (-?\d+)", 1).cast("long")
    archives.write_warc(archives.read_arc(spark, arc_path), path, order=page_id("http_header"))
    return archives.payload_facts(archives.read_warc(spark, path)).select(
        page_id("http_header").alias("page_id"), "payload_bytes", F.col("payload_sha256").alias("payload_digest"),
        "record_type", page_id("original").alias("refers_to"))
