"""Rearrange texts for models that learn to fill in a missing middle.

A document is a piece table: a list of stretches of buffers that never change, one
with its text and one with the marks. Cutting a document splits a stretch,
rearranging it permutes the list, and the inverse permutation restores it. Text is
only copied when the result is written; digests are taken stretch by stretch.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.frames import add_columns, quoted
from gridloom.llm.words import flat

MARKS = memoryview(b"<P><M><S>")
#: Places of mark and text of the prefix, of the middle and of the suffix in each form.
ORDERS = {"psm": (0, 1, 4, 5, 2, 3), "spm": (4, 5, 0, 1, 2, 3)}
PLAIN = "plain"
LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True


@dataclass(frozen=True)
class Pieces:
    """A text as stretches (buffer, start, end), empty ones included."""

    stretches: tuple[tuple[memoryview, int, int], ...]

    @classmethod
    def of(cls, text: bytes | memoryview) -> Pieces:
        return cls(((memoryview(text), 0, len(text)),))

    def cut(self, *places: int) -> Pieces:
        """Split the stretches at these places of the text, in rising order. Each
        place ends a stretch, so equal ones leave an empty one between them."""
        out, done, waiting = [], 0, list(places)
        for buffer, start, end in self.stretches:
            while waiting and waiting[0] <= done + end - start:
                to = start + waiting.pop(0) - done
                out.append((buffer, start, to))
                done, start = done + to - start, to
            out.append((buffer, start, end))
            done += end - start
        return Pieces(tuple(out))

    def marked(self) -> Pieces:
        """The three stretches of a text that was cut twice, each after its mark."""
        return Pieces(tuple(x for i, piece in enumerate(self.stretches) for x in ((MARKS, 3 * i, 3 * i + 3), piece)))

    def permuted(self, order: tuple[int, ...]) -> Pieces:
        return Pieces(tuple(self.stretches[i] for i in order))

    def views(self):
        return (buffer[start:end] for buffer, start, end in self.stretches)

    def text(self) -> bytes:
        return b"".join(self.views())

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for view in self.views():
            digest.update(view)
        return digest.hexdigest()


def rearranged(text: bytes, form: str, first: int, second: int) -> Pieces:
    """``text`` with its middle, between two byte positions, moved to the end."""
    pieces = Pieces.of(text)
    return pieces if form == PLAIN else pieces.cut(first, second).marked().permuted(ORDERS[form])


def restored(text: bytes, form: str) -> Pieces:
    """The original of a rearranged text: cut at its marks, put back in order and
    without them."""
    pieces = Pieces.of(text)
    if form == PLAIN:
        return pieces
    order = ORDERS[form]
    at = [text.index(bytes(MARKS[3 * (i // 2):3 * (i // 2) + 3])) for i in order[::2]]
    edges = [edge for start in at for edge in (start, start + 3)]
    pieces = Pieces(pieces.cut(*edges).stretches[1:])  # Nothing stands before the first mark.
    inverse = tuple(int(i) for i in np.argsort(order))
    return pieces.permuted(inverse[1::2])


def draws(id: object, seed: int) -> list[int]:
    """Four numbers under 2**32 that follow from an id."""
    digest = hashlib.sha256(f"{seed}:{'' if id is None else id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4)]


def rearrange_texts(docs: DataFrame, id: str = "doc_id", text: str = "text", seed: int = 1,
                    plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Cut every text in three and move the middle to the end.

    Texts are cut between units, runs of letters A-Z or single other characters, at
    two places that follow from ``id`` and ``seed``. ``plain`` per cent of the texts
    stay as they are, as do empty ones and those that hold a mark already; of the
    others, ``suffix_first`` per cent begin with the suffix.

    Returns ``id``; ``n``, units; ``form``, "plain", "psm" or "spm";
    ``prefix_chars`` and ``middle_chars``, null for plain texts; ``arranged``, the
    text with its marks; and ``arranged_sha256``, in hex. A null text counts as
    empty, a null id as an empty one; rows that repeat an id are cut alike.
    """
    def compute(batch):
        data, rows = flat(batch.column("text_"))
        letter, begins = LETTER[data], (data & 0xC0) != 0x80
        chars = np.concatenate([[0], np.cumsum(begins)])
        inner = letter[1:] & letter[:-1]
        begins[1:] &= ~inner
        begins[rows[:-1][np.diff(rows) > 0]] = True
        units = np.append(np.flatnonzero(begins), len(data))
        first = np.searchsorted(units[:-1], rows)
        out = {name: [] for name in ("n", "form", "prefix_chars", "middle_chars", "arranged", "arranged_sha256")}
        for i, key in enumerate(batch.column("row_").field("id").to_pylist()):
            n, begin, whole = int(first[i + 1] - first[i]), int(rows[i]), data[rows[i]:rows[i + 1]].tobytes()
            one, two, three, four = draws(key, seed)
            form = (PLAIN if not n or three % 100 >= 100 - plain or any(bytes(MARKS[k:k + 3]) in whole for k in (0, 3, 6))
                    else "spm" if four % 100 < suffix_first else "psm")
            a, b = (begin + len(whole) if unit == n else int(units[first[i] + unit]) for unit in sorted((one % (n + 1), two % (n + 1))))
            pieces = rearranged(whole, form, a - begin, b - begin)
            sizes = (None, None) if form == PLAIN else (chars[a] - chars[begin], chars[b] - chars[a])
            for values, value in zip(out.values(), (n, form, *sizes, pieces.text().decode(), pieces.sha256())):
                values.append(value)
        return out

    source = docs.select(quoted(id).alias("id"), quoted(text).cast("string").alias("text"))
    made = add_columns(source, "text", "n long, form string, prefix_chars long, middle_chars long, arranged string, arranged_sha256 string", compute)
    return made.select(F.col("id").alias(id), *made.columns[2:])


def restore_texts(arranged: DataFrame) -> DataFrame:
    """Put texts back in order: replaces ``arranged`` by ``restored`` and adds
    ``restored_sha256``. Uses nothing but ``arranged`` and ``form``; other columns
    are kept, but for any of the two names."""
    def compute(batch):
        forms, texts = batch.column("row_").field("form").to_pylist(), batch.column("text_").to_pylist()
        pieces = [restored((text or "").encode(), form or PLAIN) for text, form in zip(texts, forms)]
        return {"restored": [x.text().decode() for x in pieces], "restored_sha256": [x.sha256() for x in pieces]}

    return add_columns(arranged, "arranged", "restored string, restored_sha256 string", compute).drop("arranged")
