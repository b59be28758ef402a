"""Recurring lines go, lines of copies and unique lines stay."""

from __future__ import annotations

import random

from spendscope.llm import linededup
from tests.llm.rows import ODD, documents, sentence


def test_recurring_templates_are_dropped(spark):
    draw = random.Random(6)
    passage = sentence(draw, 60)
    texts, wanted = list(ODD), list(ODD)
    for i in range(12):
        own = [sentence(draw, 30 + 40 * i), "short line", sentence(draw, 9)]
        # One field varies, with and without digits in it.
        footer = f"printed on page {i} of the annual report for {sentence(draw, 1)} and all partners"
        texts.append("\n".join([own[0], passage, own[1], footer, own[2]]))
        wanted.append("\n".join(own))
    copied = "\n".join(sentence(draw, 20) for _ in range(4))
    edited = [copied.replace(copied.split()[i], "edit") for i in range(10)]
    texts += [copied] * 50 + edited
    wanted += [copied] * 50 + edited
    out = linededup.drop_recurring_lines(documents(spark, texts, extra=True))
    assert out.columns == documents(spark, texts, extra=True).columns
    assert {r.doc_id: r.text for r in out.collect()} == dict(enumerate(wanted))


def test_many_short_messages_with_one_footer(spark):
    draw = random.Random(4)
    footer = "sent from my made up phone in a hurry"
    own = [sentence(draw, draw.randint(3, 25)) for _ in range(200)]
    rows = linededup.drop_recurring_lines(documents(spark, [f"{text}\n{footer}" for text in own])).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(own))


def test_short_copies_stay_whole(spark):
    draw = random.Random(9)
    lines = [sentence(draw, 8) for _ in range(3)]
    texts = []
    for i in range(60):
        words = "\n".join(lines).split(" ")
        words[i % len(words)] = words[i % len(words)][::-1]
        texts.append(" ".join(words))
    rows = linededup.drop_recurring_lines(documents(spark, texts)).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(texts))


def test_texts_under_one_id_are_told_apart(spark):
    draw = random.Random(2)
    shared, own = sentence(draw, 12), sentence(draw, 12)
    docs = documents(spark, [f"{sentence(draw, 20 * i)}\n{shared}" for i in range(1, 9)])
    other = documents(spark, [f"{sentence(draw, 6)}\n{own}"])
    found = [r.text for r in linededup.drop_recurring_lines(docs.unionAll(other)).filter("doc_id = 0").collect()]
    assert sum(own in text for text in found) == 1 and not any(shared in text for text in found)


def test_fields_without_digits(spark):
    draw = random.Random(21)
    own = [sentence(draw, 30) for _ in range(40)]
    texts = []
    for text in own:
        name, place, title = (sentence(draw, 1) for _ in range(3))
        posted = f"Posted by {name} in Sports today"
        greeting = f"{name} is a member of this site"
        card = f"written by {name} for the made up paper of {place} and its many readers"
        texts.append("\n".join([posted, greeting, text, card, "All rights reserved"]))
    rows = linededup.drop_recurring_lines(documents(spark, texts)).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(own))


def test_documents_of_equal_length_share_a_line(spark):
    draw = random.Random(22)
    own = ["".join(draw.choices("abcdefgh   ", k=400)).strip().ljust(400, "x") for _ in range(5)]
    line = "a line that five documents of one length have"
    rows = linededup.drop_recurring_lines(documents(spark, [f"{line}\n{text}" for text in own])).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(own))


def test_equals_a_plain_search(spark):
    """Against all documents compared with each other, whole texts at a time."""
    draw = random.Random(23)
    pool = [sentence(draw, draw.choice([3, 4, 6, 12, 30])) for _ in range(25)]
    texts = []
    for _ in range(60):
        lines = [sentence(draw, 40), *draw.sample(pool, draw.randint(0, 2)), sentence(draw, 40)]
        texts += ["\n".join(lines)] * draw.choice([1, 1, 1, 4])
    different = {text: set(text.split("\n")) for text in texts}
    wanted = [
        "\n".join(line for line in text.split("\n") if sum(line in lines for lines in different.values()) < 3)
        for text in texts
    ]
    assert wanted != texts
    rows = linededup.drop_recurring_lines(documents(spark, texts)).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(wanted))


def test_long_texts(spark):
    draw = random.Random(24)
    footer = "this footer stands below every page here"
    own = [f"{sentence(draw, 500)} " * 1000 + "x" * 1_000_000 for _ in range(3)]
    texts = [f"{text}\n{footer}" for text in own]
    texts.append("\n".join(f"{footer}\nown{i} x" for i in range(50_000)))
    rows = {r.doc_id: r.text for r in linededup.drop_recurring_lines(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(3)] == own
    assert rows[3] == "\n".join(f"own{i} x" for i in range(50_000))


def test_plan_has_no_python(spark):
    plan = linededup.drop_recurring_lines(documents(spark, ["a b c d e f"]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_repeated_and_no_rows(spark):
    docs = documents(spark, ["one two three four five six", None])
    assert linededup.drop_recurring_lines(docs.unionAll(docs)).count() == 4
    assert linededup.drop_recurring_lines(documents(spark, [])).count() == 0
