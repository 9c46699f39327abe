"""Language, quality and language-model scores on invented texts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from texts import ODD, documents, prose

from gridloom.llm.language import Pieces, expected_uses, forward, held_out, identify, learn_languages
from gridloom.llm.ngram_model import learn_weights, score_texts
from gridloom.llm.quality_model import fit_quality, isotonic, score_quality, with_statistics
from gridloom.llm.quality_rules import apply_rules, likeness, trusted_texts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_base_score_and_counts_equal_brute_force(spark):
    texts = [*ODD, *[prose(i, 80) for i in range(30)], prose(1, 80)]
    training = F.col("doc_id") % 4 != 0
    tokens = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in enumerate(texts)}
    counts = Counter(w for i, words in tokens.items() if i % 4 for w in words)
    n, v = sum(counts.values()), len(counts)
    rows = score_texts(documents(spark, texts), training).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = tokens[row.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert row.base_score == pytest.approx(base) and -math.inf < row.score < 0


def test_pairs_help_to_predict_held_out_texts(spark):
    # Made-up texts in which each word has only two followers.
    def chain(seed):
        rng, at, out = random.Random(seed), 0, []
        for _ in range(60):
            at = (3 * at + rng.choice((1, 2))) % 50
            out.append(f"w{at}")
        return " ".join(out)

    rows = score_texts(documents(spark, [chain(i) for i in range(80)]), F.col("doc_id") >= 8).where("doc_id < 8").collect()
    assert sum(r.score for r in rows) > 0.5 * sum(r.base_score for r in rows)


def test_scores_without_training_rows_and_of_an_empty_table(spark):
    docs = documents(spark, ["a b", None])
    assert [r.n_known for r in score_texts(docs, F.lit(False)).collect()] == [0, 0]
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_weights_follow_the_better_estimate():
    # Context level 3; a pair share of one tenth against a token seen once in a million.
    weights = learn_weights(np.array([(3 * 120 + 9) * 120 + 1]), np.array([1000.0]), 10**6, 10**5)
    assert weights[3, 0] > 0.99 and np.allclose(weights.sum(axis=1), 1)


def test_forward_sums_all_segmentations():
    pieces = Pieces(RANKS)
    words = [b" the", b" then", b" q"]
    edges = np.cumsum([0, *map(len, words)])
    chances = np.random.default_rng(0).uniform(0.1, 1, (pieces.count, 2))
    numbers = {}
    for start in range(5):
        for end in range(start + 1, 6):
            part = b" then"[start:end]
            lattice = pieces.lattice(np.frombuffer(part, np.uint8), np.array([0, len(part)]))
            if (len(part), len(part)) in lattice:
                numbers[part] = lattice[len(part), len(part)][1][0]

    def total(word):
        return 1 if not word else sum(chances[numbers[word[:k]]] * total(word[k:]) for k in range(1, len(word) + 1) if word[:k] in numbers)

    lattice = pieces.lattice(np.frombuffer(b"".join(words), np.uint8), edges)
    reached = forward(lattice, int(edges[-1]) + 3, edges[:-1] + np.arange(3), chances)
    assert np.allclose(reached[edges[2] + 1], total(b" then"))
    uses = expected_uses(pieces, words[:2], np.array([2, 3]), chances[:, 0])
    covered = sum(uses[number] * len(part) for part, number in numbers.items())
    assert covered == pytest.approx(2 * 4 + 3 * 5)


def test_languages_are_told_apart_on_held_out_texts(spark):
    def speak(seed, syllables):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(40))

    kinds = {"aa": ["ing", "the", "ou", "sh"], "bb": ["ción", "que", "ll", "os"]}
    rows = [(i, speak(i, kinds[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages, chances = learn_languages(docs.where("doc_id >= 20"), RANKS)
    assert languages == ["aa", "bb"]
    found = identify(docs.where("doc_id < 20"), RANKS, languages, chances).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found)
    odd = {r.doc_id: (r.lang_pred, r.score) for r in identify(documents(spark, [None, "", "12 !?", "漢字", "the"]), RANKS, languages, chances).collect()}
    assert all(odd[i] == ("und", 0.0) for i in range(3)) and odd[3][0] in languages and odd[4][0] == "aa"


def test_long_words_of_rare_characters_leave_other_texts_alone(spark):
    # Made-up texts: lines of characters that no labelled text has, or only one.
    odd = ["─│┌┐└┘├┤┬┴┼═║╒╓╔╕╖╗╘" * 3, "აბგდევზთიკლმნოპჟრსტუფქღყშჩცძწჭხჯჰ" * 2]
    known = [(i, "the thing shall " * 2000, "aa") for i in range(4)] + [(i, "que los niños " * 2000, "bb") for i in range(4)]
    later = [(10, odd[0], None), (11, odd[1], None), (12, "the thing", None), (13, "los niños", None)]
    for more in ([], [(4, odd[0], "bb"), (5, odd[1], "aa")]):
        labelled = spark.createDataFrame(known + more, "doc_id long, text string, lang string")
        languages, chances = learn_languages(labelled, RANKS)
        assert languages == ["aa", "bb"] and np.isfinite(chances).all() and np.allclose(chances.sum(axis=0), 1)
        # Much rarer still, as after learning from a large table.
        for rare in (chances, np.maximum(chances ** 2, 1e-14)):
            docs = spark.createDataFrame(later, "doc_id long, text string, lang string").coalesce(1)
            found = {r.doc_id: (r.lang_pred, r.score) for r in identify(docs, RANKS, languages, rare).collect()}
            assert found[12][0] == "aa" and found[13][0] == "bb" and found[10] == ("und", 0.0)
            assert all(0.4999 < found[i][1] <= 1 for i in (11, 12, 13))


def test_rare_languages_are_learned_from_large_tables(spark):
    rows = [(f"the thing {i}", "aa") for i in range(3000)] + [("los niños", "bb"), ("der hund", "cc")] + [("les enfants", "dd")] * 500 + [("12 !?", "ee")]
    languages, _ = learn_languages(spark.createDataFrame(rows, "text string, lang string"), RANKS, rounds=1, sample=20)
    assert languages == ["aa", "bb", "cc", "dd"]


def test_no_language_without_labels(spark):
    docs = documents(spark, ["some text", None], lang=None)
    languages, chances = learn_languages(docs, RANKS)
    assert languages == []
    assert {r.lang_pred for r in identify(docs, RANKS, languages, chances).collect()} == {"und"}


def test_isotonic_pools_what_is_out_of_order():
    steps = isotonic(np.array([0.0, 3, 1, 0, 4]), np.array([4.0, 4, 4, 0, 4]))
    assert steps.tolist() == [0, 0.5, 0.5, 0.75, 1]


def test_quality_model_and_rules_tell_shouting_from_prose(spark):
    texts = [t.upper().replace(" ", "!! ") if i % 4 == 0 else t for i, t in enumerate(prose(i, 60) for i in range(200))]
    docs = documents(spark, texts)
    labelled = with_statistics(docs).withColumn("label", (F.col("doc_id") % 4 != 0).cast("int"))
    model = fit_quality(labelled.where("doc_id >= 40").withColumn("calibrate", held_out("doc_id", 3, 0)))
    for row in score_quality(labelled.where("doc_id < 40"), model).collect():
        assert (row.score >= 0.7) == bool(row.label) and 0 <= row.score <= 1
    odd = score_quality(with_statistics(documents(spark, ODD)), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)

    ratios = likeness(docs, docs.where("doc_id % 4 = 1"))
    assert all(r.kept == (r.doc_id % 4 != 0) for r in apply_rules(docs, ratios).collect())
    assert np.allclose(likeness(docs, docs.limit(0)), 0)
    assert fit_quality(labelled.limit(0).withColumn("calibrate", F.lit(True))).steps.tolist()[:1] == [0.5]


def test_trusted_ids_are_not_broadcast(spark):
    docs = documents(spark, ["a", None, "c", "d"])
    found = trusted_texts(docs, spark.createDataFrame([(0,), (0,), (1,), (3,), (None,), (9,)], "doc_id long"))
    assert sorted(r.text_ for r in found.collect()) == ["a", "d"]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_rule_measures_equal_plain_counts(spark):
    texts = [*ODD, "one two\nthree\none two\n\n \n|#| **", "k l m n o p q r " * 4 + "end of it all", prose(5, 300), "é漢 x\n" * 40]
    for row in apply_rules(documents(spark, texts), np.zeros(1 << 16)).collect():
        text = texts[row.doc_id] or ""
        words = [w.decode() for w in text.encode().split()]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert (row.n_symbols, row.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)))
        failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
        assert (row.base_failed, row.kept) == (failed, not failed)
