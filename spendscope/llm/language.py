"""Language identification by a mixture over each document's n-grams.

Every language of the labelled documents gets a distribution over hashed
letter trigrams. A document is then seen as a mixture of languages: expectation
maximisation estimates each language's share of its trigrams, and a language
joins the set only if it raises the likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import tables

#: The model has one count per language and bucket; the driver holds no more.
BUCKETS = 1 << 14
UNDETERMINED = "und"

_LETTER = np.full(256, 32, np.uint32)
_LETTER[[*range(97, 123), *range(128, 256)]] = [*range(97, 123), *range(128, 256)]


def trigram_counts(text: str) -> np.ndarray:
    """How often each bucket's byte trigrams occur; what is not a letter counts as a space."""
    raw = _LETTER[np.frombuffer(f" {text.lower()} ".encode("utf-8"), np.uint8)]
    grams = raw[:-2] | raw[1:-1] << 8 | raw[2:] << 16
    return np.bincount((grams * np.uint32(2654435761)) >> 18, minlength=BUCKETS)


def has_letter(text: str) -> bool:
    """Whether any character is a letter; numerals and signs with a case, such as Ⅷ, are none."""
    return any(map(str.isalpha, text))


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``labelled`` (``text``, ``lang``) and the probability of
    each bucket in each, from the counts of all its rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                found[lang] = found.get(lang, 0) + trigram_counts(text)
        for lang, counts in found.items():
            seen = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": counts[seen]})

    rows = (
        labelled.select("text", "lang")
        .filter("text IS NOT NULL AND lang IS NOT NULL")
        .mapInPandas(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), BUCKETS), 0.5)
    np.add.at(counts, (np.searchsorted(languages, rows["lang"]), rows["bucket"].to_numpy(int)), rows["n"])
    return languages, counts / counts.sum(axis=1, keepdims=True)


def mixture(counts: np.ndarray, likelihood: np.ndarray, steps: int = 20) -> tuple[np.ndarray, float]:
    """Shares of the languages (rows of ``likelihood``) in the counted grams
    by expectation maximisation, and the log-likelihood they reach."""
    share = np.full(len(likelihood), 1 / len(likelihood))
    for _ in range(steps if len(share) > 1 else 0):
        share = share * (likelihood @ (counts / (share @ likelihood)))
        share /= share.sum()
    return share, float(counts @ np.log(share @ likelihood))


def language_set(text: str, likelihood: np.ndarray) -> list[tuple[int, float]]:
    """Languages of the text and their shares, largest first.

    Starting from the best single language, the next by share is added while
    twice the gain in log-likelihood exceeds the logarithm of the number of
    trigrams; the gain is divided by three, as each letter is in three of them.
    """
    counts = trigram_counts(text)
    seen = np.flatnonzero(counts)
    counts, likelihood = counts[seen].astype(float), likelihood[:, seen]
    alone = np.log(likelihood) @ counts
    share, _ = mixture(counts, likelihood, steps=8)
    best = int(np.argmax(alone))
    order = [best, *(i for i in np.argsort(-share, kind="stable") if i != best)]
    chosen, reached = [(best, 1.0)], float(alone[best])
    for size in range(2, len(order) + 1):
        share, value = mixture(counts, likelihood[order[:size]])
        if 2 * (value - reached) / 3 <= np.log(counts.sum()):
            break
        chosen, reached = sorted(zip(order[:size], share), key=lambda x: -x[1]), value
    return [(int(i), float(s)) for i, s in chosen]


def identify_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``languages`` for every row.

    The model learns from the rows of ``docs`` where ``learn_from`` holds and
    text and lang are given; a prediction uses the text alone. ``score`` is
    the main language's share and ``languages`` lists all with their shares.
    A NULL text, one without letters, or any text when nothing could be
    learned is ``und`` with score 0 and no languages. Columns other than
    ``doc_id``, ``text`` and ``lang`` are ignored.
    """
    languages, likelihood = learn_languages(docs.filter(learn_from))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if not languages or text is None or not has_letter(text):
                    out.append((doc_id, UNDETERMINED, 0.0, []))
                    continue
                found = language_set(text, likelihood)
                out.append((doc_id, languages[found[0][0]], min(found[0][1], 1.0), [{"lang": languages[i], "share": s} for i, s in found]))
            yield pd.DataFrame(out, columns=["doc_id", "lang_pred", "score", "languages"])

    return docs.select("doc_id", "text").mapInPandas(
        predict, "doc_id long, lang_pred string, score double, languages array<struct<lang:string,share:double>>"
    )


def fold(doc_id: str = "doc_id") -> Column:
    """Which of four equal parts a document belongs to; part 2 is held out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three of four parts."""
    found = identify_languages(tables.documents(spark, sf_dir), fold() != 2)
    return found.select("doc_id", (fold() == 2).alias("held_out"), "lang_pred", "score", "languages")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a main language: it holds half of the text or more."""
    found = identify_languages(docs, fold() != 2).filter("score >= 0.5")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)
