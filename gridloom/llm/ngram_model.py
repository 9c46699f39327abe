"""Score texts with an interpolated bigram model learned from the same corpus.

A text is a sequence of lower-case words and one end mark; the first word follows
an end mark. A token's probability mixes three maximum-likelihood estimates: its
share among what follows the token before it, its share among all tokens, and one
over the number of distinct tokens plus one for unknown ones. The weights depend
on how often the token before was seen (deleted interpolation): they are learned
by expectation-maximisation on held-out counts, in which every training text is
judged by the counts of all others.

Counting is exact and distributed (see ``tally``). What expectation-maximisation
needs of the corpus is a histogram: held-out tokens by context frequency and by
the two estimates, on a fine logarithmic scale.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.llm.frames import add_columns, arrow_schema, arrow_table, quoted, schema_of, stage
from gridloom.llm.tally import into_blocks, totals_of, with_totals
from gridloom.llm.words import LOWER_VALUES, flat, mix, per_row, spans, word_hashes

END = np.uint64(0xD1B54A32D192ED03)
PAIR = np.uint64(0x9FB21C651E98DF25)
LEVELS = 32  # of context frequency, by powers of two
FINE = 8  # steps of the histogram for each power of ten
STEPS = 120
COUNTED = "training boolean, singles binary, pairs binary, cells binary, times binary, types long"
PRIOR = 0.1  # of the unigram base score


@dataclass
class Tokens:
    """The tokens of a block of texts, one after the other, and their keys."""

    first: np.ndarray
    row: np.ndarray
    training: np.ndarray
    keys: list[np.ndarray]
    which: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table) -> Tokens:
        data, rows = flat(table.column("text"))
        starts, ends, first = spans(data, rows)
        n = len(rows) - 1
        row = np.repeat(np.arange(n), np.diff(first) + 1)
        first = first + np.arange(n + 1)
        single = np.full(first[-1], END)
        inner = np.ones(len(single), dtype=bool)
        inner[first[1:] - 1] = False
        single[inner] = word_hashes(data, starts, ends, LOWER_VALUES)
        pair = mix(np.concatenate([[END], single[:-1]]) * PAIR + single)
        found = [np.unique(x, return_inverse=True) for x in (single, pair)]
        training = table.column("training").to_numpy(zero_copy_only=False).astype(bool)
        return cls(first, row, training, [k for k, _ in found], [w for _, w in found])

    def counts(self) -> list[tuple[np.ndarray, np.ndarray, None]]:
        learned = self.training[self.row]
        return [(keys, np.bincount(which[learned], minlength=len(keys)), None) for keys, which in zip(self.keys, self.which)]

    def own(self, kind: int) -> np.ndarray:
        """How often each token's key occurs in the token's own text."""
        both = self.row * np.int64(len(self.keys[kind])) + self.which[kind]
        _, which, times = np.unique(both, return_inverse=True, return_counts=True)
        return times[which]

    def contexts(self, values: np.ndarray, end: int) -> np.ndarray:
        """A value of the token before each token; ``end`` at a text's start."""
        before = np.concatenate([[end], values[:-1]]) if len(values) else values
        before[self.first[:-1]] = end
        return before


def level(count: np.ndarray) -> np.ndarray:
    """0 for unseen contexts, else 1 + the whole part of log2."""
    return np.minimum(np.frexp(count.astype(np.float64))[1], LEVELS - 1)


def cell(context: np.ndarray, pair: np.ndarray, single: np.ndarray) -> np.ndarray:
    """The histogram cell of tokens with these counts of context, pair and token."""
    with np.errstate(divide="ignore", invalid="ignore"):
        share = np.where(pair > 0, 1 + np.rint(-FINE * np.log10(pair / context)), 0)
        count = np.where(single > 0, 1 + np.rint(FINE * np.log10(single)), 0)
    return ((level(context) * STEPS + np.minimum(share, STEPS - 1)) * STEPS + np.minimum(count, STEPS - 1)).astype(np.int64)


@dataclass
class Model:
    tokens: int
    types: int
    weights: np.ndarray  # by context level: of the pair, single and even estimate

    def chances(self, context: np.ndarray, pair: np.ndarray, single: np.ndarray) -> np.ndarray:
        a, b, c = self.weights[level(context)].T
        return a * pair / np.maximum(context, 1) + b * single / max(1, self.tokens) + c / (self.types + 1)


def learn_weights(cells: np.ndarray, times: np.ndarray, tokens: int, types: int, rounds: int = 200) -> np.ndarray:
    """Expectation-maximisation over the held-out histogram. A tenth of a token
    is added to each estimate's share, so that no token is impossible."""
    rest, count = np.divmod(cells, STEPS)
    at, share = np.divmod(rest, STEPS)
    chances = np.column_stack([np.where(share > 0, 10.0 ** (-(share - 1) / FINE), 0),
                               np.where(count > 0, np.minimum(10.0 ** ((count - 1) / FINE) / max(1, tokens), 1), 0),
                               np.full(len(cells), 1 / (types + 1))])
    weights = np.full((LEVELS, 3), 1 / 3)
    for _ in range(rounds):
        parts = weights[at] * chances
        parts *= (times / parts.sum(axis=1))[:, None]
        sums = np.column_stack([np.bincount(at, part, LEVELS) for part in parts.T]) + [0.1, 0.1, 0.1]
        weights = sums / sums.sum(axis=1, keepdims=True)
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]
    return weights


def score_texts(docs: DataFrame, training: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows where ``training`` holds and score every row.

    Returns ``id``; ``n_tokens``, words and the end mark; ``n_known``, tokens seen
    in training; ``train_tokens``, all tokens of training; ``base_score``, log10
    probability under additively smoothed unigrams; and ``score``, that under the
    interpolated model. A null text counts as empty: one end mark. Repeated rows
    are counted and scored each. Without training rows all tokens are equally
    unlikely.
    """
    source = docs.select(quoted(id).alias("id"), quoted(text).cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    blocks, buckets = into_blocks(source)
    fields = StructType([*source.select("id").schema, *schema_of(COUNTED)])

    def finish(table: pa.Table, totals: pa.Table) -> pa.Table:
        schema = arrow_schema(fields)
        if not table.num_rows:
            types = sum(d for k, d in zip(totals.column("kind").to_pylist(), totals.column("distinct").to_pylist()) if k == 0)
            made = arrow_table({name: [None] for name in schema.names} | {"types": [types]}, schema)
            return pa.Table.from_batches([made], schema)
        tokens = Tokens.of(table)
        single, pair = (totals_of(totals, kind)[tokens.which[kind]] for kind in (0, 1))
        end = int(single[tokens.first[1] - 1])
        learned = tokens.training[tokens.row]
        others = [(x - tokens.own(kind))[learned] for kind, x in enumerate((single, pair))]
        contexts = (tokens.contexts(single, end) - tokens.contexts(tokens.own(0), 1))[learned]
        cells, times = np.unique(cell(contexts, others[1], others[0]), return_counts=True)
        cuts = (8 * tokens.first).tolist()
        n = table.num_rows
        columns = {name: [packed[a:b] for a, b in zip(cuts, cuts[1:])] for name, packed in (("singles", single.tobytes()), ("pairs", pair.tobytes()))}
        columns |= {"id": table.column("id"), "training": table.column("training"), "types": [None] * n,
                    "cells": [cells.tobytes(), *[None] * (n - 1)], "times": [times.tobytes(), *[None] * (n - 1)]}
        return pa.Table.from_batches([arrow_table(columns, schema)], schema)

    counted = stage(with_totals(blocks, buckets, lambda table: Tokens.of(table).counts(), finish, fields), "token-counts", compression="zstd")
    rows = counted.where("types is null")
    tokens, end = rows.where("training").agg(F.sum(F.octet_length("singles") / 8), F.count("*")).first()
    types = counted.agg(F.sum("types")).first()[0] or 0

    def unfold(batches):
        for batch in batches:
            cells, times = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int64) for c in ("cells", "times"))
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(times)], names=["cell", "times"])

    held_out = (counted.where("cells is not null").select("cells", "times").mapInArrow(unfold, "cell long, times long")
                .groupBy("cell").agg(F.sum("times")).collect())  # at most LEVELS * STEPS**2 cells
    cells, times = np.array(held_out, np.int64).reshape(-1, 2).T
    model = Model(int(tokens or 0), types, learn_weights(cells, times, int(tokens or 0), types))
    shared = docs.sparkSession.sparkContext.broadcast((model, end))

    def compute(batch):
        model, end = shared.value
        single = np.frombuffer(b"".join(batch.column("text_").to_pylist()), np.int64)
        pair = np.frombuffer(b"".join(batch.column("row_").field("pairs").to_pylist()), np.int64)
        sizes = np.asarray(batch.column("row_").field("size"))
        first = np.concatenate([[0], np.cumsum(sizes)])
        context = np.concatenate([[end], single[:-1]])
        context[first[:-1]] = end
        base = np.log10((single + PRIOR) / (model.tokens + PRIOR * (model.types + 1)))
        return {"n_known": per_row(single > 0, first), "base_score": per_row(base, first),
                "score": per_row(np.log10(model.chances(context, pair, single)), first)}

    rows = rows.select("id", "pairs", "singles", (F.octet_length("singles") / 8).cast("long").alias("size"))
    made = add_columns(rows, "singles", "n_known long, base_score double, score double", compute)
    return made.select(F.col("id").alias(id), F.col("size").alias("n_tokens"), "n_known",
                       F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
