"""Token counts of whole texts under a SentencePiece BPE vocabulary.

Texts fall into pre-tokens, runs of spaces with what follows them, beyond which
no piece reaches. The distinct pre-tokens of a slice of rows are held as one
ragged array of symbols and merged in step (see ``merging``); a text's count is
the sum over its pre-tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.frames import add_columns
from gridloom.llm.merging import Merges, merge_all, merge_long
from gridloom.llm.words import flat, per_row

LONG = 256  # symbols from which a pre-token is merged on its own
SPACE_MARK = "▁"


class PieceVocabulary:
    """Symbols and merges of a SentencePiece BPE model whose text
    normalisation only marks spaces, with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize("ａ a  ") != f"{SPACE_MARK}ａ{SPACE_MARK}a{SPACE_MARK * 2}":
            raise ValueError(f"{path}: only models that keep their text as it is can be counted")
        skip = {i for i in range(model.vocab_size()) if model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i)}
        pieces = {model.id_to_piece(i): -model.get_score(i) for i in range(model.vocab_size()) if i not in skip}
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
            raise ValueError(f"{path}: pieces that span several words aren't supported")
        symbols = {s: i for i, s in enumerate(sorted({*pieces, *"".join(pieces)}))}
        ranks = {score: i for i, score in enumerate(sorted(set(pieces.values())))}
        rows = [(symbols[p[:k]], symbols[p[k:]], ranks[score], symbols[p]) for p, score in pieces.items()
                for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols]
        self.merges = Merges(*zip(*rows))
        self.pairs = {(a, b): (rank, into) for a, b, rank, into in rows}
        # A symbol that is no piece falls back to one token for each byte.
        self.tokens = np.array([1 if s in pieces else len(s.encode()) for s in symbols] + [1, 2, 3, 4])
        self.other = len(symbols)
        chars = [(ord(s), i) for s, i in symbols.items() if len(s) == 1]
        self.by_char = np.full(0x110000, -1, dtype=np.int32)
        self.by_char[[c for c, _ in chars]] = [i for _, i in chars]

    def count(self, words: pa.Array) -> np.ndarray:
        """Tokens of each pre-token, given as UTF-8 with plain spaces."""
        data, rows = flat(words)
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        first = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[rows]
        chars = np.where(chars == 32, ord(SPACE_MARK), chars)
        ids = self.by_char[chars]
        unknown = ids < 0
        width = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)
        ids[unknown] = self.other + width[unknown] - 1
        sizes = np.diff(first)
        counts = np.zeros(len(sizes), dtype=np.int64)
        for i in np.flatnonzero(sizes > LONG):
            counts[i] = self.tokens[merge_long(ids[first[i]:first[i + 1]].tolist(), self.pairs)].sum()
        short = np.repeat(sizes <= LONG, sizes)
        ids = ids[short]
        sizes = sizes[sizes <= LONG]
        edges = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        merged, alive = merge_all(ids, edges[:-1], self.merges)
        counts[np.diff(first) <= LONG] = per_row(self.tokens[merged] * alive, edges)
        return counts


def count_texts(vocabulary: PieceVocabulary, texts: pa.Array) -> np.ndarray:
    """Tokens of each text; null and empty texts have none."""
    marked = pa.array([" " + x.replace(SPACE_MARK, " ") if x else "" for x in texts.to_pylist()], pa.large_string())
    data, rows = flat(marked)
    space = data == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[rows[:-1][np.diff(rows) > 0]] = True
    starts = np.flatnonzero(begins)
    offsets = np.append(starts, len(data))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    distinct = words.dictionary_encode()
    counts = vocabulary.count(distinct.dictionary)[np.asarray(distinct.indices)] if len(starts) else np.zeros(0, np.int64)
    return per_row(counts, np.searchsorted(starts, rows))


def token_counts(docs: DataFrame, model: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens) to every row.

    ``model`` is the path of a SentencePiece model; begin, end and other special
    tokens are not counted and their strings in a text are ordinary text. A null
    text counts as an empty one, with no token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceVocabulary(model))

    def compute(batch):
        texts = batch.column("text_")
        return {"n_bytes": pc.fill_null(pc.binary_length(texts), 0), "n_tokens": count_texts(shared.value, texts)}

    return add_columns(docs, text, "n_bytes long, n_tokens long", compute).withColumn("over_limit", F.col("n_tokens") > limit)
