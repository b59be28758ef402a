"""Find secrets in text with patterns and a linear-chain random field.

Three patterns give the base findings. A conditional random field then tags
every token as the begin or inside of a secret or as outside, from the token's
shape, the separator and words beside it and how much of the file is code, and
adds what the patterns miss. Viterbi decoding is exact but runs only where it
matters: a token whose evidence for "outside" outweighs any gain from its
neighbours' tags is outside on every best path and splits the text there.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import tables, words

#: The base patterns: kind, pattern, the group whose length counts and its least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
KINDS = ("assign", "access", "hex", "tagged")

BEGIN, INSIDE, OUTSIDE = range(3)
#: Number of values of each feature: length and switches, characters used, separator, words before and after, share of code.
SIZES = (16 * 8, 16, 8, 1024, 1024, 4 * 8)

_CLASS = np.zeros(256, np.int8)
_CLASS[[*range(97, 123), *range(128, 256)]] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
_CLASS[[ord(c) for c in "+/_-"]] = 4
_SEPARATOR = np.full(256, 7, np.int8)
for _value, _chars in enumerate((" ", "\n\r", "=", ":", "\"'`", ".,;", "@#$%&")):
    _SEPARATOR[[ord(c) for c in _chars]] = _value


def base_findings(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of the patterns' matches, by start and kind."""
    found = [
        (m.start(), KINDS.index(kind), m.end())
        for kind, pattern, group, least in PATTERNS
        for m in pattern.finditer(text)
        if len(m[group]) >= least
    ]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def token_features(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last+1 byte of each token, and its six features."""
    kinds = _CLASS[raw]
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = kinds > 0
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.zeros((0, len(SIZES)), np.int64)
    used = np.bitwise_or.reduceat(np.left_shift(1, kinds, dtype=np.int8), starts) >> 1
    switched = np.zeros(len(raw) + 1, np.int64)
    np.cumsum(kinds[1:] != kinds[:-1], out=switched[1:-1])
    switches = np.minimum(switched[ends - 1] - switched[starts], 7)
    length = np.minimum(ends - starts, 45) // 3
    separator = np.where(starts > 0, _SEPARATOR[raw[starts - 1]], 1)
    # The neighbours by their first bytes, length and last byte, letter case aside.
    lower = raw | 32
    name = (lower[starts].astype(np.int64) * 31 + lower[np.minimum(starts + 1, ends - 1)]) * 31 + lower[ends - 1] + 7 * (ends - starts)
    name %= 1023
    before = np.concatenate([[1023], name[:-1]])
    after = np.concatenate([name[1:], [1023]])
    code = min(3, int(20 * np.isin(separator, (2, 3, 4)).mean()))
    return starts, ends, np.stack([length * 8 + switches, used & 15, separator, before, after, code * 8 + separator], axis=1)


class TokenField:
    """A linear-chain field: weights per feature value and tag, and per pair of tags."""

    def __init__(self):
        self.offsets = np.concatenate([[0], np.cumsum(SIZES)[:-1]])
        self.weights = np.zeros((sum(SIZES), 3))
        self.moves = np.zeros((3, 3))

    def evidence(self, features: np.ndarray) -> np.ndarray:
        return self.weights[features + self.offsets].sum(axis=-2)

    def fit(self, features: np.ndarray, tags: np.ndarray, steps: int = 150, rate: float = 0.1) -> None:
        """Maximise the conditional likelihood of windows of tokens (windows x
        tokens x features, windows x tokens) with Adam and a small penalty."""
        places = features + self.offsets
        wanted = np.eye(3)[tags]
        wanted_moves = np.einsum("nti,ntj->ij", wanted[:, :-1], wanted[:, 1:])
        moments = [np.zeros_like(x) for x in (self.weights, self.weights, self.moves, self.moves)]
        count, length = tags.shape
        for step in range(1, steps + 1):
            local = np.exp(np.clip(self.evidence(features), -30, 30))
            moves = np.exp(self.moves)
            ahead, back = np.empty_like(local), np.ones_like(local)
            ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
            for t in range(1, length):
                ahead[:, t] = ahead[:, t - 1] @ moves * local[:, t]
                ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
            for t in range(length - 2, -1, -1):
                back[:, t] = (back[:, t + 1] * local[:, t + 1]) @ moves.T
                back[:, t] /= back[:, t].sum(axis=1, keepdims=True)
            chance = ahead * back
            chance /= chance.sum(axis=2, keepdims=True)
            pair = ahead[:, :-1, :, None] * moves * (local[:, 1:] * back[:, 1:])[:, :, None, :]
            pair /= pair.sum(axis=(2, 3), keepdims=True)
            slope = np.zeros_like(self.weights)
            np.add.at(slope, places.reshape(-1, len(SIZES)), (wanted - chance).reshape(-1, 1, 3))
            for x, gradient, first, second in (
                (self.weights, slope / count - 1e-4 * self.weights, moments[0], moments[1]),
                (self.moves, (wanted_moves - pair.sum(axis=(0, 1))) / count, moments[2], moments[3]),
            ):
                first += 0.1 * (gradient - first)
                second += 0.01 * (gradient**2 - second)
                x += rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)

    def decode(self, features: np.ndarray) -> list[tuple[int, int]]:
        """Runs (first token, last token + 1) tagged as secrets on the best path."""
        local = self.evidence(features)
        sway = 2 * (self.moves.max() - self.moves.min())
        open_ones = np.flatnonzero(local[:, OUTSIDE] - local[:, :OUTSIDE].max(axis=1) <= sway)
        out = []
        for run in np.split(open_ones, np.flatnonzero(np.diff(open_ones) > 1) + 1) if len(open_ones) else []:
            first, last = int(run[0]), int(run[-1]) + 1
            tags = self._best_path(local[first:last], first > 0, last < len(local))
            for i, tag in enumerate(tags):
                if tag == BEGIN or tag == INSIDE and (not i or tags[i - 1] == OUTSIDE):
                    out.append([first + i, first + i + 1])
                elif tag == INSIDE:
                    out[-1][1] += 1
        return [tuple(x) for x in out]

    def _best_path(self, local: np.ndarray, preceded: bool, followed: bool) -> list[int]:
        score, came = local[0] + (self.moves[OUTSIDE] if preceded else 0), []
        for row in local[1:]:
            ways = score[:, None] + self.moves
            came.append(ways.argmax(axis=0))
            score = ways.max(axis=0) + row
        tags = [int(np.argmax(score + (self.moves[:, OUTSIDE] if followed else 0)))]
        for step in reversed(came):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]


def example_lines(count: int = 600) -> list[tuple[str, int, int]]:
    """Generated lines with one secret each: text, first and last+1 character."""
    draw = np.random.default_rng(5)
    names = ("client_secret", "auth", "private_key", "access_key", "credential", "bearer", "pwd", "passphrase", "session", "signing_key")
    alphabets = (string.ascii_letters + string.digits, string.hexdigits.lower()[:16], string.ascii_uppercase + string.digits)
    out = []
    for i in range(count):
        name, between = names[draw.integers(len(names))], ("=", ": ", ' = "', ": '", " ")[draw.integers(5)]
        head = f"{name}{between}"
        secret = "".join(draw.choice(list(alphabets[i % 3]), draw.integers(16, 44)))
        out.append((f"{head}{secret} ", len(head), len(head) + len(secret)))
    return out


def learn_field(texts: list[str], window: int = 16) -> TokenField:
    """A field fitted to the base findings in the texts and to generated lines
    put between parts of them."""
    draw = np.random.default_rng(3)
    windows: list[tuple[np.ndarray, np.ndarray]] = []

    def add(text: str, secrets: list[tuple[int, int]], others: int) -> None:
        raw = np.frombuffer(text.encode("utf-8"), np.uint8)
        starts, ends, features = token_features(raw)
        if len(starts) < window:
            return
        tags = np.full(len(starts), OUTSIDE)
        middles = []
        for first, last in secrets:
            first, last = (len(text[:x].encode("utf-8")) for x in (first, last))
            held = np.flatnonzero((starts >= first) & (ends <= last))
            if len(held):
                tags[held], tags[held[0]] = INSIDE, BEGIN
                middles.append(int(held[0]))
        # A token that looks random and that no pattern found may still be a
        # secret: it is no example of "outside".
        unclear = (tags == OUTSIDE) & (features[:, 0] % 8 > 3)
        for middle in [*middles, *draw.integers(0, len(starts), others)]:
            first = int(np.clip(middle - window // 2, 0, len(starts) - window))
            if not unclear[first : first + window].any():
                windows.append((features[first : first + window], tags[first : first + window]))

    for text in texts:
        secrets = []
        for kind, pattern, group, least in PATTERNS:
            secrets += [m.span(group) for m in pattern.finditer(text) if len(m[group]) >= least]
        add(text, secrets, 3)
    filler = [t[:300] for t in texts if len(t) > 200] or ["the report was read by the team on the first day of the month " * 4]
    for i, (line, first, last) in enumerate(example_lines()):
        around = filler[i % len(filler)]
        add(f"{around} {line}{around}", [(len(around) + 1 + first, len(around) + 1 + last)], 1)
    field = TokenField()
    field.fit(np.stack([f for f, _ in windows]), np.stack([t for _, t in windows]))
    return field


def tagged_findings(text: str, field: TokenField, least: int = 12) -> list[tuple[int, int]]:
    """(start, end) of the secrets that the field tags, in characters."""
    raw = np.frombuffer(text.encode("utf-8"), np.uint8)
    starts, ends, features = token_features(raw)
    found = [(int(starts[a]), int(ends[b - 1])) for a, b in field.decode(features)] if len(starts) else []
    plain = len(raw) == len(text)
    return [
        (a, b) if plain else (len(raw[:a].tobytes().decode("utf-8")), len(raw[:b].tobytes().decode("utf-8")))
        for a, b in found
        if b - a >= least
    ]


def _listed(found: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in found)


def scan_secrets(docs: DataFrame, sample: int = 3000, sample_chars: int = 20_000) -> DataFrame:
    """Findings of every row: a count per base pattern, the SHA-256 of the base
    findings' list, the list of all findings and how many the field added.

    A finding is ``kind:start:end`` in characters, end exclusive. The field is
    fitted to at most ``sample`` texts of up to ``sample_chars`` characters,
    those with the smallest hashes of their ids (one text per id), and to
    generated lines; every text is then scanned whole. A NULL or empty text has no findings. Needs
    ``doc_id`` and ``text``; other columns are ignored.
    """
    short = docs.filter(F.length("text") <= sample_chars).select("text", F.xxhash64("doc_id").alias("place"))
    # The ids' hashes are ranked first: no task sends texts that are not used.
    last = short.select("place").orderBy("place").limit(sample).agg(F.max("place")).first()[0]
    # One text per id, so a repeated id adds no more than a single one.
    sampled = short.filter(F.col("place") <= last).groupBy("place").agg(F.min("text").alias("text")).orderBy("place")
    field = learn_field([r["text"] for r in sampled.collect()])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                base = base_findings(text or "")
                extra = [
                    (start, "tagged", end)
                    for start, end in tagged_findings(text or "", field)
                    if all(end <= s or start >= e for s, _, e in base)
                ]
                counts = [sum(kind == k for _, kind, _ in base) for k in KINDS[:3]]
                every = sorted(base + extra, key=lambda x: (x[0], KINDS.index(x[1])))
                digest = hashlib.sha256(_listed(base).encode()).hexdigest()
                out.append((doc_id, *counts, digest, _listed(every), len(extra)))
            yield pd.DataFrame(out, columns=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_tagged"])

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_tagged long"
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets in all documents."""
    return scan_secrets(tables.documents(spark, sf_dir))
