"""Remove passages that occur more than once anywhere in a corpus.

Every window of ``window`` consecutive words gets a Rabin-Karp hash; the hashes
are counted over the whole corpus (see ``tally``), and windows counted twice or
more merge into maximal intervals, which are cut out of the texts. All windows
are judged on the texts as given, so every copy of a passage goes, the first one
included. Windows count as equal if 80 bits of two hashes are: of n windows, about
n * n / 2**81 pairs are by chance, one in a hundred corpora of a terabyte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.llm.frames import arrow_schema, arrow_table, quoted, schema_of, slices, without
from gridloom.llm.tally import into_blocks, totals_of, with_totals
from gridloom.llm.words import covered, flat, mix, spans, whole_windows, window_hashes, word_hashes

ADDED = "n_words long, n_removed long"
OTHER = np.uint64(0xA0761D6478BD642F)  # turns word hashes into independent ones


def cut(text: bytes, starts: np.ndarray, gone: np.ndarray) -> bytes:
    """``text`` without the stretches from each removed word to the next kept one."""
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    at = [*starts.tolist(), len(text)]
    pieces, done = [], 0
    for a, b in edges.reshape(-1, 2):
        pieces.append(text[done:at[a]])
        done = at[b]
    return b"".join([*pieces, text[done:]])


def parts(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """A block's rows in slices, so that only what all of them share is held at once."""
    for batch in table.to_batches():
        yield from slices(batch, "text")


def window_keys(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``window`` words within a text, and 16 bits of others."""
    data, rows = flat(texts)
    starts, ends, first = spans(data, rows)
    at, hashes = whole_windows(first, window), word_hashes(data, starts, ends)
    checks = window_hashes(mix(hashes ^ OTHER), window)[at] >> np.uint64(48)
    return window_hashes(hashes, window)[at], checks.astype(np.uint16)


def joined(pieces: Iterable[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    return [np.concatenate(arrays) for arrays in zip(*pieces)]


def spread(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each of ``keys`` its value; ``values`` has one for each distinct key, in order."""
    order = np.argsort(keys)
    new = np.diff(keys[order], prepend=np.uint64(0)) != 0
    new[:1] = False
    out = np.empty(len(keys), values.dtype)
    out[order] = values[np.cumsum(new)]
    return out


def remove_repeats(docs: DataFrame, text: str = "text", window: int = 35) -> DataFrame:
    """Cut repeated windows of ``window`` words out of column ``text``.

    Returns all rows and columns of ``docs`` with the shortened text, plus
    ``n_words`` (before) and ``n_removed``. A null text stays null and has no
    words; a text shorter than the window is kept; repeated rows count as
    repeated texts, so they lose all their windows.
    """
    added = schema_of(ADDED)
    rest = without(docs, [text, *added.names])
    source = docs.select(quoted(text).cast("string").alias("text"),
                         F.struct(F.lit(0).alias("none_"), *[quoted(c) for c in rest.columns]).alias("row"))
    blocks, buckets = into_blocks(source)
    fields = StructType([source.schema["row"], source.schema["text"], *added.fields])

    def keys_of(table):
        keys, checks = joined(window_keys(part.column("text"), window) for part in parts(table))
        distinct, where, counts = np.unique(keys, return_index=True, return_counts=True)
        return [(distinct, np.minimum(counts, 2), checks[where])]

    def finish(table, totals):
        schema = arrow_schema(fields)
        if not table.num_rows:
            return pa.Table.from_batches([], schema)
        often = totals_of(totals, 0) > 1
        repeated = spread(joined((window_keys(part.column("text"), window)[:1] for part in parts(table)))[0], often)
        made, done = [], 0
        for part in parts(table):
            data, rows = flat(part.column("text"))
            starts, _, first = spans(data, rows)
            at = whole_windows(first, window)
            gone = covered(len(starts), at[repeated[done:done + len(at)]], window)
            done += len(at)
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
            texts = part.column("text").to_pylist()
            for i in np.flatnonzero(removed):
                a, b = first[i], first[i + 1]
                texts[i] = cut(data[rows[i]:rows[i + 1]].tobytes(), starts[a:b] - rows[i], gone[a:b]).decode()
            made.append(arrow_table({"row": part.column("row"), "text": texts, "n_words": np.diff(first), "n_removed": removed}, schema))
        return pa.Table.from_batches(made, schema)

    made = with_totals(blocks, buckets, keys_of, finish, fields)
    columns = [F.col("text").alias(c) if c == text else F.col("row")[c].alias(c)
               for c in docs.columns if c == text or c in rest.columns]
    return made.select(*columns, *added.names)
