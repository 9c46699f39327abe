"""Language identification with unigram piece models over a public vocabulary.

A word can be cut into vocabulary pieces in many ways. Each language has its own
piece probabilities, and a word's probability in it is the sum over all ways to
cut the word, computed by a forward pass; a text's is the product over its words.
The probabilities are fitted by expectation-maximisation: forward and backward
passes give each piece's expected number of uses in the language's texts.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.frames import add_columns, arrow_schema, arrow_table, quoted, schema_of, slices, stage, tidy
from gridloom.llm.merging import Table
from gridloom.llm.words import BYTE_VALUES, IS_SPACE, LOWER, flat, mix, per_row, powers, spans, word_hashes
from gridloom.session import ship_package

UNKNOWN = "und"
#: Longer words are read as several words of so many bytes.
LONGEST = 60
SMOOTHING = 0.1
#: Words less likely than this in some language are computed again in logs, as
#: what was lost to the smallest float could matter.
TINY = 1e-280
SAMPLE = 20_000
BREAKS = IS_SPACE.copy()
BREAKS[[b for b in range(128) if not chr(b).isalpha()]] = True


class Pieces:
    """The pieces of a rank file (base64 bytes and a number on each line) in
    lower case, without those that hold other ASCII characters than letters but
    for a space in front."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            tokens = {base64.b64decode(line.split()[0]).lower() for line in file if line.strip()}
        tokens = sorted(t for t in tokens if len(t) == 1 or len(t) <= LONGEST and not BREAKS[list(t[1:])].any() and (t[0] == 32 or not BREAKS[t[0]]))
        self.longest = max(map(len, tokens))
        self.count = len(tokens)
        data = np.frombuffer(b"".join(tokens), np.uint8)
        edges = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        self.table = Table(word_hashes(data, edges[:-1], edges[1:]))

    def lattice(self, data: np.ndarray, edges: np.ndarray) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """All pieces in all words: by (end, length) within the word, the node
        where each ends and its number. A word of n bytes has n + 1 nodes."""
        sizes = np.diff(edges)
        word = np.repeat(np.arange(len(sizes)), sizes)
        end = np.arange(1, len(data) + 1)
        within = end - edges[:-1][word]
        power, inverse = powers(len(data) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * power[:len(data)])])
        found = {}
        for length in range(1, self.longest + 1):
            at = np.flatnonzero(within >= length)
            if not len(at):
                break
            known, piece = self.table.find(mix((sums[at + 1] - sums[at + 1 - length]) * inverse[at + 1 - length]))
            at, piece = at[known], piece[known]
            order = np.argsort(within[at].astype(np.uint8), kind="stable")
            at, piece = at[order], piece[order]
            cuts = np.searchsorted(within[at], np.arange(length, LONGEST + 3)).tolist()
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    found[length + i, length] = (at[a:b] + word[at[a:b]] + 1, piece[a:b])
        return dict(sorted(found.items()))


def distinct_words(data: np.ndarray, rows: np.ndarray):
    """Distinct words, in lower case with a space in front, as flat bytes and
    edges; which one each word is; and each row's first word."""
    starts, ends, first = spans(data, rows, BREAKS)
    parts = -(-(ends - starts) // LONGEST)
    first = np.concatenate([[0], np.cumsum(parts)])[first]
    step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + step * LONGEST
    ends = np.minimum(np.repeat(ends, parts), starts + LONGEST)
    _, one, which = np.unique(word_hashes(data, starts, ends, BYTE_VALUES[LOWER]), return_index=True, return_inverse=True)
    starts, sizes = starts[one], ends[one] - starts[one] + 1
    edges = np.concatenate([[0], np.cumsum(sizes)])
    source = np.arange(edges[-1]) + np.repeat(starts - 1 - edges[:-1], sizes)
    words = LOWER[data[source]] if len(source) else np.zeros(0, np.uint8)
    words[edges[:-1]] = 32
    return words, edges, which, first


def forward(lattice, nodes: np.ndarray, heads: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """For each node and language, the probability of the word up to there."""
    reached = np.zeros((nodes, chances.shape[1]))
    reached[heads] = 1
    for (_, length), (node, piece) in lattice.items():
        reached[node] += reached[node - length] * chances[piece]
    return reached


def forward_logs(lattice, nodes: np.ndarray, heads: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """As :func:`forward`, but from logs to logs, which no word is too unlikely for."""
    reached = np.full((nodes, logs.shape[1]), -np.inf)
    reached[heads] = 0
    for (_, length), (node, piece) in lattice.items():
        reached[node] = np.logaddexp(reached[node], reached[node - length] + logs[piece])
    return reached


def word_logs(pieces: Pieces, words: np.ndarray, edges: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The log probability of each word in each language."""
    def reach(step, words, edges, numbers):
        n = len(edges) - 1
        return step(pieces.lattice(words, edges), len(words) + n, edges[:-1] + np.arange(n), numbers)[edges[1:] + np.arange(n)]

    reached = reach(forward, words, edges, chances)
    logs = np.log(np.maximum(reached, TINY))
    low = np.flatnonzero((reached < TINY).any(axis=1))
    if len(low):
        sizes = np.diff(edges)[low]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        source = np.arange(ends[-1]) + np.repeat(edges[low] - ends[:-1], sizes)
        logs[low] = reach(forward_logs, words[source], ends, np.log(chances))
    return logs


def expected_uses(pieces: Pieces, words: list[bytes], times: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Expected number of uses of each piece in words that occur ``times``."""
    edges = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
    lattice = pieces.lattice(np.frombuffer(b"".join(words), np.uint8), edges)
    heads, tails = edges[:-1] + np.arange(len(words)), edges[1:] + np.arange(len(words))
    logs = np.log(chances)
    before = forward_logs(lattice, int(edges[-1]) + len(words), heads, logs[:, None])[:, 0]
    after = np.full(len(before), -np.inf)
    after[tails] = np.log(times) - before[tails]
    uses = np.zeros(pieces.count)
    for (_, length), (node, piece) in reversed(lattice.items()):
        onward = logs[piece] + after[node]
        uses += np.bincount(piece, np.exp(before[node - length] + onward), pieces.count)
        after[node - length] = np.logaddexp(after[node - length], onward)
    return uses


def learn_languages(docs: DataFrame, vocabulary: str, lang: str = "lang", text: str = "text",
                    rounds: int = 3, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Fit piece probabilities for every language that labels a text.

    Rows without a word or label teach nothing. Of a language with more than
    ``sample`` texts about so many are taken, by a hash of the text, and one at
    least, so that every language is learned however large the table is. Returns
    the languages, sorted, and a matrix of pieces by languages; an empty table
    gives no language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(quoted(lang).cast("string").alias("lang"), quoted(text).cast("string").alias("text_")).where("lang is not null")
    rows = rows.where(F.col("text_").rlike(r"[A-Za-z]|[^\x00-\x7F]")).withColumn("place", F.pmod(F.xxhash64("text_"), F.lit(1 << 32)))
    bounds = rows.groupBy("lang").agg(F.greatest(F.min("place") + 1, F.lit(float(sample << 32)) / F.count("*")).alias("bound"))
    # One row for each language.
    rows = rows.join(F.broadcast(bounds), "lang").where("place < bound").select("lang", "text_")
    pieces = spark.sparkContext.broadcast(Pieces(vocabulary))

    def count_words(batches):
        schema = arrow_schema(schema_of("lang string, word binary, times long"))
        for batch in batches:
            for part in slices(batch, "text_"):
                labels = part.column("lang").dictionary_encode()
                data, at = flat(part.column("text_"))
                words, edges, which, first = distinct_words(data, at)
                label = np.repeat(np.asarray(labels.indices), np.diff(first))
                both, times = np.unique(label * np.int64(len(edges)) + which, return_counts=True)
                raw, word = words.tobytes(), both % len(edges)
                yield arrow_table({"lang": labels.dictionary.take(pa.array(both // len(edges))), "times": times,
                                   "word": [raw[a:b] for a, b in zip(edges[word].tolist(), edges[word + 1].tolist())]}, schema)

    words = stage(rows.mapInArrow(tidy(count_words), "lang string, word binary, times long")
                  .groupBy("lang", "word").agg(F.sum("times").alias("times")), "language-words")
    languages = sorted(row["lang"] for row in words.select("lang").distinct().collect())
    chances = np.full((pieces.value.count, len(languages)), 1 / pieces.value.count)
    for _ in range(rounds if languages else 0):
        now = spark.sparkContext.broadcast(chances)

        def expect(batches):
            schema = arrow_schema(schema_of("lang string, piece int, uses double"))
            sums = {}
            for batch in batches:
                lang_of = np.asarray(batch.column("lang").to_pylist(), dtype=object)
                word_of, times = batch.column("word").to_pylist(), np.asarray(batch.column("times"))
                for label in set(lang_of):
                    at = np.flatnonzero(lang_of == label)
                    sums[label] = sums.get(label, 0) + expected_uses(pieces.value, [word_of[i] for i in at], times[at], now.value[:, languages.index(label)])
            for label, uses in sums.items():
                used = np.flatnonzero(uses)
                yield arrow_table({"lang": [label] * len(used), "piece": used, "uses": uses[used]}, schema)

        uses = np.full(chances.shape, SMOOTHING)
        for row in words.mapInArrow(tidy(expect), "lang string, piece int, uses double").groupBy("lang", "piece").agg(F.sum("uses")).toLocalIterator():
            uses[row[1], languages.index(row[0])] += row[2]
        chances = uses / uses.sum(axis=0)
    return languages, chances


def identify(docs: DataFrame, vocabulary: str, languages: list[str], chances: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, the likeliest language, and ``score``, its probability
    if all were equally likely beforehand.

    A null text, one without a letter, or any text if no language was learned
    gives ``und`` and 0. Ties go to the first language in order.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((Pieces(vocabulary), chances))

    def compute(batch):
        pieces, chances = shared.value
        texts = batch.column("text_")
        data, rows = flat(texts)
        words, edges, which, first = distinct_words(data, rows)
        logs = word_logs(pieces, words, edges, chances)
        totals = np.stack([per_row(logs[:, k][which], first) for k in range(len(languages))], axis=1) if languages else np.zeros((len(texts), 1))
        best = totals.argmax(axis=1)
        score = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        plain = per_row(((data | 32) >= 97) & ((data | 32) <= 122), rows) > 0
        known = [bool(languages) and (p or any(map(str.isalpha, x or ""))) for p, x in zip(plain.tolist(), texts.to_pylist())]
        return {"lang_pred": [languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known)], "score": np.where(known, score, 0.0)}

    return add_columns(docs, text, "lang_pred string, score double", compute)


def held_out(id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` equal parts, by its id; a null
    id belongs to none."""
    return F.coalesce(F.crc32(quoted(id).cast("string").cast("binary")) % folds == fold, F.lit(False))
