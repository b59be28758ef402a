"""Document fingerprints from chains of content words (SpotSigs).

Wherever a common word stands, the next content words form a chain. Common
words are spread evenly through running text but rare in menus and lists, so
the set of chains describes what a document says. A share of the single words
joins them, all in a text without chains and ever fewer the more chains there
are, so texts of every kind are described and a small edit changes the set a
little. Documents are compared by
the Jaccard similarity of their sets; two sets of very different size cannot
be similar, so sizes are looked at first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import tables, words

#: Common words of English, German, French and Spanish after which chains start.
ANCHORS = (
    "the of and to in is that it for was on are as with at be this have from or by a an "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les en un du une que est pour qui dans par au pas sur "
    "el y se no por con su para como los del las"
)
CHAIN = 2
#: With this many chains, half of the single words join them.
HALF_WORDS = 8

_ANCHOR_HASHES = np.unique(words.word_hashes(ANCHORS))


def signatures(text: str | None) -> np.ndarray:
    """The sorted set of the text's chains and of a share of its single words,
    as 32-bit numbers. Words are chosen by their own number, so texts with
    about as many chains choose the same ones. A text without words has none."""
    numbers = words.word_hashes(text)
    if not len(numbers):
        return np.zeros(0, np.uint32)
    common = np.isin(numbers, _ANCHOR_HASHES)
    content = np.flatnonzero(~common)
    anchors = np.flatnonzero(common)
    following = np.searchsorted(content, anchors)
    complete = following + CHAIN <= len(content)
    anchors, following = anchors[complete], following[complete]
    total = numbers[anchors]
    for step in range(CHAIN):
        total = words.mixed(total + numbers[content[following + step]])
    chosen = numbers >> np.uint64(32) < np.uint64((HALF_WORDS << 32) // (HALF_WORDS + len(total)))
    total = np.concatenate([total, numbers[chosen]])
    return np.unique((total >> np.uint64(32)).astype(np.uint32))


def to_text(found: np.ndarray) -> str:
    """A set of signatures as text: eight hexadecimal digits each."""
    return found.astype(">u4").tobytes().hex()


def likeness(left: np.ndarray, right: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets, or 0 if it is under
    ``least``; sets whose sizes rule that out are not compared."""
    small, large = sorted((len(left), len(right)))
    if not large:
        return 1.0
    if small < least * large or not small:
        return 0.0
    shared = len(np.intersect1d(left, right, assume_unique=True))
    value = shared / (small + large - shared)
    return value if value >= least else 0.0


def beside_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``halo``, in parts that hold consecutive
    documents by descending id, each part sorted and followed by one document
    more (``halo`` true): the first of the next part, or of all parts."""
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id")
    shares = [i / parts for i in range(1, parts)]
    bounds = np.unique(ids.agg(F.percentile_approx("doc_id", shares, 100 * parts)).first()[0] or [0])

    @F.pandas_udf("int")
    def part_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, doc_id.to_numpy()))

    # One row per part reaches the driver.
    firsts = ids.groupBy(part_of("doc_id").alias("part")).agg(F.max("doc_id").alias("first")).orderBy("part").collect()
    after = {r["first"]: firsts[(i + 1) % len(firsts)]["part"] for i, r in enumerate(firsts)}

    @F.pandas_udf("array<int>")
    def parts_of(doc_id: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, doc_id.to_numpy())
        return pd.Series([[p, after[d]] if d in after else [p] for p, d in zip(own.tolist(), doc_id.tolist())])

    return (
        docs.select("doc_id", "text", F.posexplode(parts_of("doc_id")).alias("copy", "part"))
        .select("doc_id", "text", "part", (F.col("copy") > 0).alias("halo"))
        .repartition("part")
        .sortWithinPartitions("part", "halo", F.desc("doc_id"), "text")
    )


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, with likenesses.

    The edited copy's last half (rounded down) is replaced by the first as
    many characters, or all, of the next document by descending id; the last
    document is followed by the first, a single one by itself. A NULL text
    counts as empty; two texts without words are alike. Needs ``doc_id`` and
    ``text``; rows that share an id follow each other in the order of their
    texts. An empty table gives no rows.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in RESULT.split(", ")]
        before = None
        for batch in batches:
            out = []
            for doc_id, text, part, halo in zip(batch["doc_id"], batch["text"], batch["part"], batch["halo"]):
                text = text or ""
                found = signatures(text)
                if before and before[2] == part and not before[4]:
                    last_id, last, _, own, _ = before
                    half = len(last) // 2
                    edited = last[: len(last) - half] + text[:half]
                    changed = signatures(edited)
                    out.append(
                        (last_id, len(last), hashlib.sha256(edited.encode("utf-8")).hexdigest(), to_text(own), to_text(changed),
                         likeness(own, changed), likeness(own, found))
                    )
                before = (doc_id, text, part, found, halo)
            yield pd.DataFrame(out, columns=names)

    return beside_next(docs).mapInPandas(run, RESULT)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents."""
    return fingerprint_documents(tables.documents(spark, sf_dir))
