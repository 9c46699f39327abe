"""Prepare a corpus of documents for language-model training, stage by stage.

Each stage takes the documents that the one before it left, as written to the
shared folder, and returns documents of the same columns; the last returns token
ids in place of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.byte_pairs import decode_ids, encode_texts
from gridloom.llm.decontaminate import contamination
from gridloom.llm.frames import stage
from gridloom.llm.language import UNKNOWN, identify, learn_languages
from gridloom.llm.queries import vocabulary
from gridloom.llm.repeats import remove_repeats
from gridloom.llm.simhash import near_duplicates

LEAST_SCORE = 0.5
LEAST_PASSAGE = 7


def with_keys(docs: DataFrame) -> DataFrame:
    """Documents as written once with a ``key`` for each row, so that rows that
    share an id, or have none, can be told apart."""
    return stage(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("document")), "keyed-documents")


def packed(docs: DataFrame) -> DataFrame:
    """Texts with their document's other columns in one, so that no result of an
    operator takes the place of a column of the same name."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))


def unpacked(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` from :func:`packed` rows, some of them ``changed``."""
    return rows.select(*[changed[c].alias(c) if c in changed else F.col(c) if c == "text" else F.col("document")[c].alias(c)
                         for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language and correct ``lang``.

    Null texts and texts without a letter go; so do those whose likeliest
    language has a score under LEAST_SCORE. Where no document names its
    language there is nothing to learn from, and only the former go, as all
    texts are then unknown: an unlabelled corpus gives an empty result.
    """
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    found = identify(packed(docs), path, *learn_languages(docs, path))
    known = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return unpacked(known, docs, lang=F.col("lang_pred"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that of the smallest
    id, one of them if several rows have it, and one without an id only if no
    other has one."""
    keyed = with_keys(docs)
    order = F.struct(F.col("document.doc_id").isNull().alias("no_id"), "document.doc_id", "key").alias("place")
    groups = near_duplicates(keyed.select(order, "document.text"), id="place", words=4, distance=4)
    others = groups.where("place.key != component_id.key").select("place.key")
    return keyed.join(others, "key", "left_anti").select("document.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 words or more that occur again anywhere, and bring
    ``n_chars`` up to date. Documents that lose all their words stay, empty."""
    kept = remove_repeats(packed(docs), window=35)
    return unpacked(kept, docs, text=F.col("text"), n_chars=F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage of LEAST_PASSAGE words or more,
    each judged by its own text; shorter ones also occur by chance."""
    keyed = with_keys(docs)
    leaks = contamination(keyed.select("key", "document.text"), spark.read.parquet(f"{folder}/benchmark.parquet"), id="key")
    return keyed.join(leaks.where(F.col("n_words") >= LEAST_PASSAGE).select("key").distinct(), "key", "left_anti").select("document.*")


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace texts by their token ids, packed little-endian 32-bit integers,
    and tell whether these decode to the same text. A null text has no tokens.

    The new columns are ``token_ids``, ``n_tokens`` and ``exact``. A document's own
    column of such a name is kept under that name with ``source_`` before it."""
    path = vocabulary("byte_bpe_50k.json")
    encoded = decode_ids(encode_texts(packed(docs), path), path)
    new = {"token_ids": F.col("token_ids"), "n_tokens": F.col("n_tokens"), "exact": F.col("decoded") == F.coalesce("text", F.lit(""))}
    own = [F.col("document")[c].alias(f"source_{c}" if c.lower() in new else c) for c in docs.columns if c != "text"]
    return encoded.select(*own, *[value.alias(name) for name, value in new.items()])


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return docs
