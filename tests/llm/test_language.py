"""Languages are told apart, mixtures are seen, odd texts are defined."""

from __future__ import annotations

import random

from spendscope.llm import language
from tests.llm.rows import ODD, documents, sentence

#: Made-up languages: each draws its words from letters of its own.
LETTERS = {"aa": "abcdefghi", "bb": "ghijklmno", "cc": "mnopqrstu"}


def test_languages_and_mixtures(spark):
    draw = random.Random(9)
    langs = [draw.choice(list(LETTERS)) for _ in range(200)]
    texts = [sentence(draw, draw.randint(5, 200), LETTERS[lang]) for lang in langs]
    mixed = sentence(draw, 300, LETTERS["aa"]) + " " + sentence(draw, 100, LETTERS["cc"])
    docs = documents(spark, [*texts, mixed, *ODD], [*langs, None, *[None] * len(ODD)], extra=True)
    rows = {r.doc_id: r for r in language.identify_languages(docs, language.fold() != 2).collect()}
    assert len(rows) == len(texts) + 1 + len(ODD)
    assert sum(rows[i].lang_pred == lang for i, lang in enumerate(langs)) >= 198
    found = {x.lang: x.share for x in rows[200].languages}
    assert set(found) == {"aa", "cc"} and abs(found["aa"] - 0.75) < 0.05
    for i, text in enumerate(ODD):
        r = rows[201 + i]
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= r.score <= 1


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["some text"], [None])
    assert language.identify_languages(docs, language.fold() != 2).first().lang_pred == "und"
    assert language.identify_languages(documents(spark, []), language.fold() != 2).count() == 0


def test_stage_keeps_documents_with_a_language(spark):
    docs = documents(spark, ["words in a text", "words again in texts", None, "12 34"])
    kept = language.keep_identified(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_letters():
    assert all(map(language.has_letter, ["a", "1 é", "你好", "ª"]))
    assert not any(map(language.has_letter, ["", " 12,5 %", "Ⅷ ⓐ", "\U0001f600"]))
