"""Draw the documents of a corpus that look most like a target collection.

Words are hashed to buckets. A bucket's gain says how much more common it is in
the target than in the corpus; a document's weight is the mean gain of its
words, and documents are drawn without replacement by their weight plus noise
that depends on their id alone.

Weights are exact integer sums over bit planes: plane k of a document has a bit
for each bucket whose count has bit k, plane j of the gains a bit for each
bucket whose gain has bit j. The ones that both planes share count 2**(k + j)
each, and the sign plane of the gains counts against the rest.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import tables
from spendscope.operators.positions import with_positions

BUCKETS = 10_000

#: Letters in lower case; every other ASCII byte but digits parts words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
#: Documents whose counts are held as a table at once.
_BLOCK = 128


class Bucketer:
    """Buckets of the features of a text: runs of up to ``longest`` words.
    Buckets of recent features are remembered, up to ``memory`` of them."""

    def __init__(self, buckets: int, longest: int, memory: int = 1_000_000):
        self._buckets, self._longest, self._memory = buckets, longest, memory
        self._known: dict[bytes, int] = {}

    def __call__(self, text: bytes | None) -> tuple[int, np.ndarray]:
        """The number of words and the bucket of each feature, repeats included."""
        words = (text or b"").translate(_WORD_BYTES).split()
        features = list(words)
        for run in range(2, self._longest + 1):
            features.extend(map(b" ".join, zip(*(words[i:] for i in range(run)))))
        if len(self._known) > self._memory:
            self._known.clear()
        known = self._known
        for feature in set(features).difference(known):
            known[feature] = zlib.crc32(feature) % self._buckets
        return len(words), np.fromiter(map(known.__getitem__, features), np.int64, len(features))


def bucket_totals(texts: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """How many features of all ``texts`` (column ``text``) lie in each bucket.
    Tasks send one number per bucket, and so does the result."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucketer, totals = Bucketer(buckets, longest), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                totals += np.bincount(bucketer(text)[1], minlength=buckets)
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": used, "n": totals[used]})

    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the logarithm of its share in the target over its
    share in the corpus, rounded down; every bucket counts once more than seen."""
    size = len(corpus)
    all_corpus, all_target = float(corpus.sum() + size), float(target.sum() + size)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of truth values as rows of 64-bit words, filled up with zeros."""
    packed = np.packbits(bits, axis=-1)
    return np.pad(packed, [(0, 0), (0, -packed.shape[-1] % 8)]).view(np.uint64)


def gain_planes(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bit planes of signed gains in two's complement, and what each is worth."""
    bits = int(np.abs(gains).max(initial=0)).bit_length() + 1
    worth = 1 << np.arange(bits, dtype=np.int64)
    worth[-1] = -worth[-1]
    return _packed(np.array([gains >> j & 1 for j in range(bits)], bool)), worth


def summed_gains(counts: np.ndarray, planes: np.ndarray, worth: np.ndarray) -> np.ndarray:
    """The gains of each row's features added up, from its bucket ``counts``."""
    sums = np.zeros(len(counts), np.int64)
    highest = counts.max(axis=1, initial=0)
    for k in range(int(highest.max(initial=0)).bit_length()):
        rows = np.flatnonzero(highest >> k)
        plane = _packed((counts[rows] >> k & 1).astype(bool))
        shared = np.bitwise_count(plane[:, None] & planes).sum(axis=2, dtype=np.int64)
        sums[rows] += (shared @ worth) << k
    return sums


def _weights(text: Column, gains: np.ndarray, longest: int) -> Column:
    """``words``, ``features`` and ``weight`` of each text."""
    planes, worth = gain_planes(gains)

    @F.pandas_udf("words long, features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        bucketer, blocks = Bucketer(len(gains), longest), []
        for first in range(0, len(texts), _BLOCK):
            found = [bucketer(text) for text in texts.iloc[first : first + _BLOCK]]
            counts = np.array([np.bincount(buckets, minlength=len(gains)) for _, buckets in found], np.int32)
            features = np.array([len(buckets) for _, buckets in found])
            weight = summed_gains(counts, planes, worth) // np.maximum(features, 1)
            blocks.append(pd.DataFrame({"words": [words for words, _ in found], "features": features, "weight": weight}))
        return pd.concat(blocks) if blocks else pd.DataFrame({"words": [], "features": [], "weight": []}, dtype="int64")

    return weigh(text.cast("binary"))


def id_noise(doc_id: Column, seed: int) -> Column:
    """1000 times a draw from the Gumbel distribution, fixed by seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row.

    Of the documents with ``least_words`` words or more, ``percent`` in a
    hundred are drawn, rounded down: those with the highest scores, ties going
    to the smaller id. ``rank`` numbers them from 1 and is NULL for all others.
    A feature is a run of up to ``longest`` words.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other
    columns are ignored. A NULL or empty text has no features and weight 0. A
    NULL id gets the noise of an empty one and comes last in a tie. Repeated
    rows are drawn one by one. An empty target makes rare words gain; an empty
    corpus gives no rows.
    """
    gains = bucket_gains(bucket_totals(docs, buckets, longest), bucket_totals(target, buckets, longest))
    weighed = docs.select("doc_id", _weights(F.col("text"), gains, longest).alias("w"))
    scored = tables.settled(
        weighed.select(
            "doc_id",
            F.col("w.features").alias("n_features"),
            F.col("w.weight").alias("weight"),
            (F.col("w.weight") + id_noise(F.col("doc_id"), seed)).alias("score"),
            (F.col("w.words") >= least_words).alias("eligible"),
        )
    )
    drawn = scored.filter("eligible").count() * percent // 100
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id")]
    rank = F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank")
    return with_positions(scored, order, "place").select("doc_id", "n_features", "weight", "score", rank)


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, a tenth of the long enough ones drawn towards the benchmark's texts."""
    return resample(tables.documents(spark, sf_dir), tables.benchmark(spark, sf_dir))
