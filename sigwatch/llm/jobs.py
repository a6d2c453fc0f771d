"""Named corpus jobs: ``job(spark, folder) -> DataFrame`` over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigwatch.llm import embeddings, filter_audit, language, licenses, lines, mixing, packing, personal, quality, simhash, top_matches
from sigwatch.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _place(kind: Column, span: Column) -> Column:
    return F.concat_ws(":", kind, span["start"].cast("string"), span["end"].cast("string"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the places, and all places to hide."""
    found = personal.sanitise(_documents(spark, folder))
    base = F.transform("base", lambda s: _place(s["kind"], s))
    terms = F.transform("terms", lambda s: _place(F.lit("term"), s))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
              for kind in personal.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(F.concat_ws(",", base), 256).alias("base_sha256"),
                        F.concat_ws(",", F.concat(base, terms)).alias("spans"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document."""
    return licenses.find_licenses(_documents(spark, folder))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(_documents(spark, folder))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with each line kept once in the whole corpus."""
    return lines.drop_repeated_lines(_documents(spark, folder).select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether it and its host pass."""
    return quality.judge_documents(_documents(spark, folder))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's number of near-duplicates and the group it belongs to."""
    return embeddings.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train_languages(docs.filter(~held_out))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens go in training sequences of 4096 tokens."""
    return packing.pack(_documents(spark, folder), default_tokenizer())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with source weights 3, 1, 2 takes, in mix order."""
    mixed = mixing.mix(_documents(spark, folder), weights=[3, 1, 2])
    return mixed.orderBy("finish", "doc_id")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove at each step of every order, by language."""
    return filter_audit.audit_filters(_documents(spark, folder), read_table(spark, folder, "labels"))


def best_matching_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, by inner product."""
    return top_matches.best_matches(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
