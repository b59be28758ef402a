"""Small tables for the corpus tests. All texts here are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Texts that operators must take: none, empty, white space, one character, marks, other scripts.
ODD = [None, "", " ", "\n\n", "a", "!!! ???", "Ünïcödé  wörds here", "\U0001f600 你好", " lead  and trail \n"]


def sentence(draw: random.Random, words: int, letters: str = "abcdefghiklmnoprstuvw") -> str:
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(words))


def documents(spark, texts, langs=None, extra: bool = False):
    rows = [(i, t, langs[i] if langs else "en", "s", len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    if extra:
        # Names that operators use for columns of their own.
        for name in ("place", "bits", "part", "component_id", "size", "shard", "languages", "score", "a", "b", "id", "node", "cell"):
            df = df.selectExpr("*", f"'x' AS {name}")
    return df
