"""Byte-level BPE ids of whole texts, with a cache of the words seen.

A single space between two other characters always starts a new piece of the
tokenizer's split pattern, so a text can be cut there and each part encoded
on its own. Most parts recur, and a dictionary gives their ids at once.
"""

from __future__ import annotations

import base64
import os
import re

import tiktoken
from tokenizers import Tokenizer

#: The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space with another white-space character beside it, or at an end of the text.
_UNSAFE_SPACE = re.compile(r"\s | \s|^ | $")

#: White space that the fast encoder's split pattern gives up on (at a million characters).
_LONG_SPACE = 500_000
_LONG_SPACE_RUN = re.compile(r"\s{%d}" % _LONG_SPACE)


def rank_file(path: str | None = None) -> str:
    """The BPE rank file: ``path``, or the one in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class CachedEncoder:
    """``ids(text)`` as the bytes of little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, cache_size: int = 400_000):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        # The same vocabulary and merges, read only if a text needs them.
        self._plain_path, self._plain = path.removesuffix(".tiktoken") + ".json", None
        self._size = cache_size
        self._known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return b"".join(i.to_bytes(4, "little") for i in self._encoding.encode_ordinary(text))

    def _encode_plainly(self, text: str) -> bytes:
        if not self._plain:
            self._plain = Tokenizer.from_file(self._plain_path)
            # Names of special tokens in a text are text.
            self._plain.encode_special_tokens = True
        return b"".join(i.to_bytes(4, "little") for i in self._plain.encode(text, add_special_tokens=False).ids)

    def ids(self, text: str) -> bytes:
        if len(text) >= _LONG_SPACE and _LONG_SPACE_RUN.search(text):
            return self._encode_plainly(text)
        if _UNSAFE_SPACE.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        if len(self._known) > self._size:
            self._known.clear()
        known = self._known
        for word in set(rest).difference(known):
            known[word] = self._encode(" " + word)
        return self._encode(first) + b"".join(map(known.__getitem__, rest))
