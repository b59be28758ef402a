"""Packing gives back every id once, and the ids are the tokenizer's."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from spendscope.llm import packing, tokens
from tests.llm.rows import ODD, documents, sentence


def reference_ids(text: str) -> list[int]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_equal_the_tokenizers():
    encoder = tokens.CachedEncoder(tokens.rank_file(), cache_size=3)
    draw = random.Random(1)
    texts = [t for t in ODD if t is not None] + [
        "It's 3.14%, isn't it?  Two  spaces\n and lines \n\n here <|endoftext|> end ",
        "tab\tand wide space  mixed x\u0085y 12a a12 ½ ² _under_ don't'll",
        " ".join(sentence(draw, 50) for _ in range(3)),
    ]
    for text in texts:
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == reference_ids(text), text


def test_ids_of_very_long_texts():
    encoder = tokens.CachedEncoder(tokens.rank_file())
    for text in (" " * 2_000_000, "a <|endoftext|>" + "\n" * 1_100_000 + "b", "a" * 2_000_000, "!" * 2_000_000):
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == reference_ids(text)


def test_every_id_lies_in_one_piece(spark):
    draw = random.Random(2)
    texts = ODD + [sentence(draw, n) for n in (1, 30, 400, 9000)] + [sentence(random.Random(3), 40)] * 60
    rows = packing.pack_along_curve(documents(spark, texts, extra=True), tokens.rank_file(), length=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert sorted(pieces) == list(range(len(texts)))
    for doc_id, found in pieces.items():
        ids = np.array(reference_ids(texts[doc_id] or "") + [0], "<u4")
        at = 0
        for r in sorted(found, key=lambda r: r.start):
            assert r.start == at and r.length > 0 and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for found in sequences.values():
        at = 0
        for r in sorted(found, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64 and at & (at - 1) == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    place = packing.hilbert_place(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_empty_table(spark):
    assert packing.pack_along_curve(documents(spark, []), tokens.rank_file()).count() == 0
