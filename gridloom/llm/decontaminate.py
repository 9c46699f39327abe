"""Find benchmark passages in training texts, also where words were replaced.

Both sides are read as lower-case words without punctuation; in scripts without
spaces each character is a word. Spaced seeds, fixed
masks over up to ``SPAN`` words that ignore some positions, are hashed at every
position of the benchmark items and of the texts; a text and an item that share a
seed are lined up at it, and the alignment is checked word by word. An item
counts as found where a stretch scores as an overlap: equal words earn 1,
replaced ones cost 4, so a stretch may hold up to a fifth replaced words. It also
counts where at most a fifth of all words that line up are replaced, wherever
these are: near an end they would cut the best stretch short. Items too short for
the masks have one seed of all their words, and are found as exact copies.

The items' seeds go to every task, in blocks of at most ``BLOCK_WORDS`` words:
a larger benchmark takes more passes over the texts, not more memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.llm.frames import arrow_schema, arrow_table, quoted, schema_of, slices, tidy
from gridloom.llm.words import IS_SPACE, LOWER_VALUES, flat, mix, spans, whole_windows, word_hashes
from gridloom.session import ship_package

#: Positions that count. However a fifth of the words of a passage of SPAN words
#: or more are replaced, one of the masks fits somewhere between them.
MASKS = ("1110111", "110100111", "1111101", "1110010011", "1000111011", "1011001011")
SPAN = 10
LEAST = 13  # words of an overlap, or the whole item if it is shorter
REPLACED = -4
BLOCK_WORDS = 1 << 19
BREAKS = IS_SPACE.copy()
BREAKS[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
FILTER_BITS = 24
SHORTEST = min(map(len, MASKS))


class Benchmark:
    """Words and seeds of one block of benchmark items."""

    def __init__(self, items: list[tuple[object, str]]):
        self.words, self.first = hashed_words(pa.array([text for _, text in items], pa.string()))
        self.ids = [id for id, _ in items]
        self.sizes = np.diff(self.first)
        self.short = ["1" * size for size in np.unique(self.sizes) if 0 < size < SHORTEST]
        at, hashes = seeds(self.words, self.first, MASKS)
        for mask in self.short:
            starts, sums = seeds(self.words, self.first, [mask])
            whole = np.isin(starts, self.first[:-1][self.sizes == len(mask)])
            at, hashes = np.append(at, starts[whole]), np.append(hashes, sums[whole])
        order = np.argsort(hashes)
        self.seeds, self.at = hashes[order], at[order]
        self.item = np.searchsorted(self.first, self.at, "right") - 1
        self.maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.maybe[hashes >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, words: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(row, item, first word, words, equal words) of each overlap."""
        at, hashes = seeds(words, first, [*MASKS, *self.short], self.maybe)
        low, high = np.searchsorted(self.seeds, hashes), np.searchsorted(self.seeds, hashes, "right")
        times = high - low
        hit = np.repeat(low - np.concatenate([[0], np.cumsum(times)[:-1]]) if len(low) else low, times) + np.arange(times.sum())
        at = np.repeat(at, times)
        row = np.searchsorted(first, at, "right") - 1
        # One check for each row, item and offset between the two.
        places = np.unique(np.stack([row, self.item[hit], at - self.at[hit] + self.first[self.item[hit]]]), axis=1).T
        # Of a short item's copies in a row the first is enough.
        again = np.append(False, (places[1:, :2] == places[:-1, :2]).all(axis=1))[:len(places)]
        places = places[~(again & (self.sizes[places[:, 1]] < SHORTEST))]
        found = {}
        for row, item, start in places.tolist():
            a, b = self.first[item], self.first[item + 1]
            skip, over = max(0, first[row] - start), max(0, start + (b - a) - first[row + 1])
            same = words[start + skip:start + (b - a) - over] == self.words[a + skip:b - over]
            scores = np.concatenate([[0], np.cumsum(np.where(same, 1, REPLACED))])
            gains = scores - np.minimum.accumulate(scores)
            to = int(gains.argmax())
            since = to - int(np.argmin(scores[:to + 1][::-1]))
            least = min(LEAST, b - a)
            if to - since < least:
                since, to = 0, len(same)
            equal = int(same[since:to].sum())
            if to - since >= least and 5 * equal >= 4 * (to - since) and (b - a >= SPAN or equal == b - a):
                new = (row, item, int(start + skip + since - first[row]), to - since, equal)
                found[row, item] = max(found.get((row, item), new), new, key=lambda x: (x[4], -x[2]))
        return list(found.values())


def hashed_words(texts) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a text column and each row's first word."""
    data, rows = flat(texts)
    starts, ends, first = spans(data, rows, BREAKS)
    # Characters of three bytes: kana and Chinese (U+3000 to U+9FFF), Thai and Lao.
    after = np.append(data[1:], np.uint8(0))
    single = np.flatnonzero(((data >= 0xE3) & (data <= 0xE9)) | ((data == 0xE0) & (after >= 0xB8) & (after <= 0xBB)))
    if len(single):
        inner = single[single + 3 < ends[np.searchsorted(starts, single, "right") - 1]] + 3
        parts = np.unique(np.concatenate([starts, single, inner]))
        ends = np.minimum(ends[np.searchsorted(starts, parts, "right") - 1], np.append(parts[1:], len(data)))
        starts, first = parts, np.searchsorted(parts, rows)
    return word_hashes(data, starts, ends, LOWER_VALUES), first


def seeds(words: np.ndarray, first: np.ndarray, masks: Sequence[str], maybe: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all seeds within rows; with ``maybe``, only those
    that the filter of known seeds lets through."""
    kept_at, kept = [], []
    salts = mix(np.arange(1, SPAN + 1, dtype=np.uint64)) | np.uint64(1)
    for mask in masks:
        starts, n = whole_windows(first, len(mask)), max(0, len(words) - len(mask) + 1)
        sums = np.full(n, int(mask, 2), dtype=np.uint64)
        for k in range(len(mask)):
            if mask[k] == "1":
                sums += words[k:k + n] * salts[k]
        sums = mix(sums)[starts] if n else sums
        at = starts
        if maybe is not None:
            passed = maybe[sums >> np.uint64(64 - FILTER_BITS)]
            at, sums = at[passed], sums[passed]
        kept_at.append(at)
        kept.append(sums)
    return np.concatenate(kept_at), np.concatenate(kept)


def contamination(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and benchmark item found in it.

    Returns ``id``, ``item``, ``first_word`` (of the document, from 0),
    ``n_words`` of the longest-matching overlap and ``n_equal`` words in it.
    Null and empty texts hold nothing; items of fewer than SPAN words are found
    as exact copies only, and the shortest may well occur in clean texts by chance;
    repeated items are found each.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select(quoted(item).alias("item"), quoted(item_text).cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / (6 * BLOCK_WORDS)))
    fields = StructType([*docs.select(quoted(id).alias(id)).schema, *items.select(F.col("item").alias(item)).schema,
                         *schema_of("first_word long, n_words long, n_equal long")])
    source = docs.select(quoted(id).alias("id"), quoted(text).cast("string").alias("text_"))

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(Benchmark([(r["item"], r["text"]) for r in rows]))

        def run(batches):
            known, schema = shared.value, arrow_schema(fields)
            for batch in batches:
                for part in slices(batch, "text_"):
                    found = known.find(*hashed_words(part.column("text_")))
                    row, which, start, words, equal = zip(*found) if found else [()] * 5
                    yield arrow_table({id: part.column("id").take(pa.array(row, pa.int64())), item: [known.ids[i] for i in which],
                                       "first_word": start, "n_words": words, "n_equal": equal}, schema)

        return source.mapInArrow(tidy(run), fields)

    return reduce(DataFrame.union, [search(block) for block in range(blocks)])
