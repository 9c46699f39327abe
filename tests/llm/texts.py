"""Small invented tables for the corpus tests."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "ren", "su", "tor", "va", "zel") for b in ("ba", "dun", "fi", "gor", "ha", "ne", "pol", "ri", "sta", "wu")]
SCHEMA = "doc_id long, text string, lang string, block string, Row_ int"


def prose(seed: int, words: int) -> str:
    """Made-up prose: random words, some capitals and line breaks."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(words))


def documents(spark, texts, lang="xx"):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, text, lang, "b", 7) for i, text in enumerate(texts)], SCHEMA).repartition(3)


ODD = [None, "", " \n\t ", "a", "Ünïcode ⅷ 漢字 \x00 😀", "x" * 5000, "same words " * 400]
