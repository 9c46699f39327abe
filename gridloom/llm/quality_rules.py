"""Keep or drop texts by rules on their layout and by likeness to trusted ones.

The likeness compares two multinomials over hashed n-grams of bytes: one of
trusted texts, one of the whole corpus. A text's log-likelihood ratio, divided by
its number of n-grams, tells whether it reads like the trusted texts; every text
is kept or dropped by a fixed threshold on it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.frames import add_columns, quoted, slices, summed
from gridloom.llm.words import BYTE_VALUES, flat, mix, per_row, covered, spans, whole_windows, window_hashes, word_hashes

GRAM = 4
BUCKET_BITS = 16
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW = 8
THRESHOLD = -0.1
PRIOR = 1 << 12


def buckets(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each n-gram of bytes, and each row's first n-gram."""
    sums = np.zeros(max(0, len(data) - GRAM + 1), dtype=np.uint64)
    for k in range(GRAM):
        sums = sums * np.uint64(0x100000001B3) + BYTE_VALUES[data[k:k + len(sums)]]
    at = whole_windows(rows, GRAM)
    found = (mix(sums)[at] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) if len(sums) else np.zeros(0, np.int64)
    return found, np.searchsorted(at, rows)


def repeated_words(data, rows, size: int = REPEAT_WINDOW):
    """Words of each row that lie in a window found twice or more in the row;
    also the starts and ends of all words and each row's first word."""
    starts, ends, first = spans(data, rows)
    at = whole_windows(first, size)
    hashes = window_hashes(word_hashes(data, starts, ends), size)[at]
    row = np.repeat(np.arange(len(rows) - 1), np.diff(first))[at]
    _, which, times = np.unique(mix(hashes + mix(row.astype(np.uint64))), return_inverse=True, return_counts=True)
    return per_row(covered(len(starts), at[times[which] > 1], size), first), starts, ends, first


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def trusted_texts(docs: DataFrame, trusted: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``text_`` of the documents whose id is in ``trusted``, each once.

    Trusted ids grow with the corpus, so they meet their texts in an exchange by id,
    whatever their number, and are never broadcast.
    """
    rows = docs.select(quoted(id).alias("id"), quoted(text).cast("string").alias("text_")).where("text_ is not null")
    chosen = trusted.select(quoted(id).alias("id")).where("id is not null")
    return rows.join(chosen.hint("merge"), "id", "left_semi").select("text_")


def likeness(docs: DataFrame, trusted: DataFrame, id: str = "doc_id", text: str = "text") -> np.ndarray:
    """Log ratio of each bucket's probability in trusted texts to that in all.

    ``trusted`` holds the ids of trusted texts. All texts count for the corpus.
    Where no text is trusted, the ratios are zero.
    """
    size = 1 << BUCKET_BITS

    def count(batches):
        sums = np.zeros(size)
        for batch in batches:
            for part in slices(batch, "text_"):
                sums += np.bincount(buckets(*flat(part.column("text_")))[0], minlength=size)
        return sums

    every = summed(docs.select(quoted(text).cast("string").alias("text_")), count, size)
    good = summed(trusted_texts(docs, trusted, id, text), count, size)
    # The trusted multinomial leans on the corpus as if PRIOR more n-grams came from it.
    corpus = (every + 1) / (every.sum() + size)
    return np.log((good + PRIOR * corpus) / (good.sum() + PRIOR)) - np.log(corpus)


def apply_rules(docs: DataFrame, ratios: np.ndarray, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Add the measures of every text and whether it is ``kept``.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters
    like # or %; ``n_dup_lines``; ``n_repeat_words``, words in 8-word windows
    found twice or more in the text; ``likeness``, the mean log ratio of its
    n-grams. ``base_failed`` holds for texts of fewer than 20 words or with over
    30 % repeated words; such texts and those with a likeness under ``threshold``
    aren't kept. A null text has no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def compute(batch):
        texts = batch.column("text_")
        data, rows = flat(texts)
        repeated, starts, ends, first = repeated_words(data, rows)
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        found, grams = buckets(data, rows)
        return {"n_words": np.diff(first), "word_chars": per_row(chars[ends] - chars[starts], first),
                "n_symbols": per_row(SYMBOLS[data], rows), "n_dup_lines": [repeated_lines(x) for x in texts.to_pylist()],
                "n_repeat_words": repeated, "likeness": per_row(shared.value[found], grams) / np.maximum(1, np.diff(grams))}

    made = add_columns(docs, text, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, likeness double", compute)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return made.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("likeness") >= threshold))
