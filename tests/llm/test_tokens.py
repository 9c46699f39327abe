"""Token ids, texts decoded from them and token counts against the libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from texts import ODD, documents, prose
from tokenizers import Tokenizer

from gridloom.llm.byte_pairs import ByteVocabulary, decode_ids, encode_texts, sufficient_lookahead
from gridloom.llm.token_counts import token_counts

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def odd_texts():
    rng = random.Random(3)
    letters = "ab the  é漢字\n\t😀.,0123\x00<s>ñ▁' 's't'll!?²Ⅷ\r\n\x85\x1c"
    made = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 50))) for _ in range(300)]
    made += ["".join(rng.choice(["ing", "tion", "the", "er", "s"]) for _ in range(1500)), "=-" * 3000, "<|endoftext|>a <|endoftext|>", " " * 99]
    return [*ODD, *made, *[prose(i, 200) for i in range(20)]]


def test_ids_and_decoded_texts_equal_the_library(spark):
    texts, library = odd_texts(), Tokenizer.from_file(BYTES)
    encoded = encode_texts(documents(spark, texts), BYTES)
    for row in decode_ids(encoded, BYTES).collect():
        text = texts[row.doc_id] or ""
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == want and row.n_tokens == len(want)
        assert row.decoded == text and row.text == texts[row.doc_id] and row.block == "b"
    assert encode_texts(documents(spark, ["x"]).limit(0), BYTES).count() == 0


def test_decoding_ids_that_break_characters():
    vocabulary, library = ByteVocabulary(BYTES), Tokenizer.from_file(BYTES)
    rng = np.random.default_rng(1)
    for _ in range(300):
        ids = rng.integers(0, 50257, 25)
        want = library.decode(ids.tolist(), skip_special_tokens=False)
        assert vocabulary.decode(ids.astype("<u4").tobytes(), step=3) == want


def test_lookahead_of_a_chain_of_merges():
    # "ab" takes the b that "bc" would need, so what follows c can matter two merges back.
    assert sufficient_lookahead([(b"a", b"b")]) == 1
    assert sufficient_lookahead([(b"c", b"d"), (b"b", b"c"), (b"a", b"b")]) == 3


def test_token_counts_equal_the_library(spark):
    texts, library = odd_texts(), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for row in token_counts(documents(spark, texts), PIECES, limit=100).collect():
        text = texts[row.doc_id] or ""
        n = len(library.encode(text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 100), text[:60]
    assert token_counts(documents(spark, ["x"]).limit(0), PIECES).count() == 0


def test_unknown_vocabulary_files_are_refused(tmp_path):
    with pytest.raises(FileNotFoundError):
        ByteVocabulary(str(tmp_path / "none.json"))
