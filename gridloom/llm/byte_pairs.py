"""Byte-level BPE encoding and decoding with bounded lookahead.

The encoder is a transducer over the text: it reads pre-tokens one by one, and a
long pre-token window by window. What follows a text can change its tokens only
near its end: if two inputs begin alike, their token borders agree up to a fixed
number of bytes before the place where they part. That number, the sufficient
lookahead, follows from the merge list alone (:func:`sufficient_lookahead`), so a
token that ends earlier than that in the window is final and is emitted, and
memory doesn't grow with the length of a pre-token. The decoder is a state
machine from bytes to characters that carries unfinished characters along.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.frames import add_columns
from gridloom.llm.merging import Merges, merge_all

#: The split pattern of this family of vocabularies.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stretches that the pattern never splits across: words with the space before
#: them, and white space as the pattern divides it.
CHUNKS = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
KNOWN = 300_000  # distinct chunks a task remembers
IDS = np.dtype("<u4")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file:
    printable ones for themselves, the others, in order, from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes before the end of a text beyond which its token borders are final.

    Suppose two texts begin alike and then part. As merges are applied in order
    of rank, the leftmost border on which their tokens differ moves left only
    when one text merges (a, b) where the other doesn't; it then lies between a
    and b. It moves on, to the left edge of a, only by a later merge whose right
    part begins with that a. ``reach[a]`` is the farthest such a border can lie
    from the parting, over all merges so far, and a merge extends the reach of
    the tokens that its right part begins with.
    """
    parts: dict[bytes, bytes] = {}
    reach: dict[bytes, int] = {}
    for a, b in merges:
        far, x = len(b), b
        while x is not None:
            far = max(far, reach.get(x, 0) + len(x) if x in reach else 0)
            x = parts.get(x)
        reach[a] = max(far, reach.get(a, 0))
        parts.setdefault(a + b, a)
    return max(reach.values(), default=1)


class ByteVocabulary:
    """A byte-level BPE vocabulary from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["normalizer"] or spec["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
            raise ValueError(f"{path}: only plain byte-level vocabularies are supported")
        letters = byte_letters()
        plain = lambda token: bytes(letters[c] for c in token)
        ids = {plain(token): i for token, i in spec["model"]["vocab"].items()}
        merges = [tuple(map(plain, pair.split(" ") if isinstance(pair, str) else pair)) for pair in spec["model"]["merges"]]
        self.merges = Merges(*zip(*[(ids[a], ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(merges)]))
        self.lookahead = sufficient_lookahead(merges)
        self.by_byte = np.array([ids[bytes([b])] for b in range(256)])
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.tokens = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in [*ids.items(), *((s.encode(), i) for s, i in self.special.items())]:
            self.tokens[i] = token
        self.split = regex.compile(PATTERN).findall
        self.borders = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def chunks(self, text: str) -> list[str]:
        """Special strings, and the chunks of what lies between them."""
        if not any(s in text for s in self.special):
            return CHUNKS.findall(text)
        found = []
        for piece in self.borders.split(text):
            found += [piece] if piece in self.special else CHUNKS.findall(piece)
        return found

    def stream(self, pre_token: bytes, window: int) -> Iterator[np.ndarray]:
        """The ids of one long pre-token, emitted as they become final."""
        at = 0
        while at < len(pre_token):
            part = np.frombuffer(pre_token[at:at + window], np.uint8)
            merged, alive = merge_all(self.by_byte[part], np.zeros(1, np.int64), self.merges)
            starts = np.flatnonzero(alive)
            ends = np.append(starts[1:], len(part))
            final = len(starts) if at + window >= len(pre_token) else int(np.searchsorted(ends, len(part) - self.lookahead, "right"))
            yield merged[starts[:final]]
            at += int(ends[final - 1])

    def learn(self, chunks: Iterable[str], known: dict[str, bytes]) -> None:
        """Encode new chunks, all short ones at once, and add them to ``known``."""
        window = 4 * self.lookahead + max(map(len, self.tokens))
        short, coded, sizes = [], [], []
        for chunk in chunks:
            if chunk in self.special:
                known[chunk] = np.array([self.special[chunk]], IDS).tobytes()
                continue
            letters = chunk.removeprefix(" ").isalpha()
            words = [chunk.encode()] if letters else [word.encode() for word in self.split(chunk)]
            if max(map(len, words)) > window:
                known[chunk] = np.concatenate([ids for word in words for ids in self.stream(word, window)]).astype(IDS).tobytes()
                continue
            short.append(chunk)
            coded += words
            sizes.append(len(words))
        if short:
            edges = np.concatenate([[0], np.cumsum(np.fromiter(map(len, coded), np.int64))])
            merged, alive = merge_all(self.by_byte[np.frombuffer(b"".join(coded), np.uint8)], edges[:-1], self.merges)
            packed = merged[alive].astype(IDS).tobytes()
            cuts = 4 * np.concatenate([[0], np.cumsum(alive)])[edges[np.concatenate([[0], np.cumsum(sizes)])]]
            cuts = cuts.tolist()
            known.update(zip(short, map(packed.__getitem__, map(slice, cuts, cuts[1:]))))

    def encode(self, texts: list[str], known: dict[str, bytes]) -> list[bytes]:
        """The token ids of each text, packed as little-endian 32-bit integers.
        ``known`` remembers chunks from one call to the next."""
        split = [self.chunks(text) for text in texts]
        if len(known) > KNOWN:
            known.clear()
        self.learn(set().union(*split).difference(known), known)
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes, step: int = 4096) -> str:
        """The text of packed ids; bytes that form no character give U+FFFD."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        numbers, parts = np.frombuffer(ids, IDS), []
        for at in range(0, len(numbers), step):
            parts.append(machine.decode(b"".join(map(self.tokens.__getitem__, numbers[at:at + step].tolist()))))
        return "".join([*parts, machine.decode(b"", True)])


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``, packed little-endian 32-bit integers, and ``n_tokens``.

    ``vocabulary`` is the path of a byte-level BPE file for ``tokenizers``. Its
    special strings in a text become their special token, as that library does by
    default. A null text counts as an empty one, with no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteVocabulary(vocabulary))

    def begin():
        known: dict[str, bytes] = {}
        return lambda batch: {"token_ids": shared.value.encode([x or "" for x in batch.column("text_").to_pylist()], known)}

    made = add_columns(docs, text, "token_ids binary", begin, begin=True)
    return made.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_ids(encoded: DataFrame, vocabulary: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of packed token ids; null gives empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(ByteVocabulary(vocabulary))

    def compute(batch):
        return {"decoded": pa.array([shared.value.decode(x or b"") for x in batch.column("text_").to_pylist()], pa.string())}

    return add_columns(encoded, ids, "decoded string", compute)
