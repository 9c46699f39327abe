"""The operators applied to the tables of a folder, one function per result.

Each function takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet``.
Vocabulary files are looked for in ``vocabularies``, by default the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.byte_pairs import decode_ids, encode_texts
from gridloom.llm.decontaminate import contamination
from gridloom.llm.infilling import rearrange_texts, restore_texts
from gridloom.llm.language import held_out, identify, learn_languages
from gridloom.llm.neighbours import nearest
from gridloom.llm.ngram_model import score_texts
from gridloom.llm.quality_model import fit_quality, score_quality, with_statistics
from gridloom.llm.quality_rules import apply_rules, likeness
from gridloom.llm.repeats import remove_repeats
from gridloom.llm.shards import assign_shards
from gridloom.llm.simhash import near_duplicates
from gridloom.llm.token_counts import token_counts
from gridloom.llm.frames import stage
from gridloom.llm.vectors import usable
from gridloom.llm.whitening import whiten, whole_steps


def vocabulary(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of 4-word shingles are linked by
    4 differing bits or fewer."""
    groups = near_duplicates(table(spark, folder, "documents", "doc_id", "text"), words=4, distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a model of nine tenths of them."""
    out = held_out("doc_id", 10, 0)
    return score_texts(table(spark, folder, "documents", "doc_id", "text"), ~out).withColumn("held_out", out)


def document_languages(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """The language of every document, learned from the labels of four fifths."""
    docs = table(spark, folder, "documents", "doc_id", "text", "lang")
    path, out = vocabulary("byte_bpe_multi_50k.tiktoken", vocabularies), held_out("doc_id", 5, 0)
    languages, chances = learn_languages(docs.where(~out), path)
    return identify(docs.select("doc_id", "text"), path, languages, chances).select("doc_id", out.alias("held_out"), "lang_pred", "score")


def token_round_trip(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = vocabulary("byte_bpe_50k.json", vocabularies)
    encoded = encode_texts(table(spark, folder, "documents", "doc_id", "text"), path).drop("text")
    return decode_ids(encoded, path).select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                                            F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good, learned from three quarters of the
    labelled ones: two to fit the model, one to calibrate it."""
    docs = stage(with_statistics(table(spark, folder, "documents", "doc_id", "text")).select("doc_id", "statistics"), "statistics")
    labels = table(spark, folder, "labels", "doc_id", F.col("quality").alias("label")).where("label is not null")
    out = held_out("doc_id", 4, 2)
    model = fit_quality(docs.where(~out).join(labels, "doc_id").select("statistics", "label", held_out("doc_id", 4, 3).alias("calibrate")))
    return score_quality(docs, model).select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the layout rules and read like those labelled good."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    ratios = likeness(docs, table(spark, folder, "labels", "doc_id", "quality").where("quality = 1"))
    return apply_rules(docs, ratios).drop("text")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 35-word passages that repeat."""
    kept = remove_repeats(table(spark, folder, "documents", "doc_id", "text"), window=35)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, one row for each document and item."""
    return contamination(table(spark, folder, "documents", "doc_id", "text"), table(spark, folder, "benchmark", "item_id", "text"))


def document_token_counts(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Tokens of every document under a 32,000-piece vocabulary."""
    return token_counts(table(spark, folder, "documents", "doc_id", "text"), vocabulary("piece_bpe_32k.model", vocabularies)).drop("text")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most."""
    placed = assign_shards(table(spark, folder, "documents", "doc_id", "text"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all others."""
    return nearest(table(spark, folder, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 20 == 0, count=20)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors along the 32 main axes of their covariance."""
    vectors = table(spark, folder, "embeddings", "vec_id", "embedding").where(usable(F.col("embedding")))
    return whiten(vectors.select("vec_id", whole_steps(F.col("embedding")).alias("x")), components=32)


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its middle moved to the end, and restored from that."""
    arranged = rearrange_texts(table(spark, folder, "documents", "doc_id", "text"))
    return restore_texts(arranged).select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                                          F.col("arranged_sha256").alias("output_sha256"), "restored_sha256")
