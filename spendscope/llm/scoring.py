"""Score documents by masked pseudo-likelihood under a window network.

A small network sees two words on each side of a masked word and predicts it.
The sum of the logarithms of all words' probabilities scores a document.

All distinct words are counted in a table that grows with the corpus. The most
common words are entries of their own in the network; each other word shares an
entry with some more, and its probability is that of the entry times its share
of the entry's count. So a word seen once is scored as one, whatever the size
of the corpus. The network predicts an entry in two steps, its class and its
place in the class, both from the words around, so no step needs a softmax over
all entries.

The network is trained on all documents where they lie: every task starts from
the same weights and takes steps on its own documents, and the tasks' weights
are averaged by words seen. Each round continues from the last average with
other documents; over the rounds every word of every document is masked once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import tables, words

#: Common words with an entry of their own, and entries that the others share.
#: They fix the size of the network, not that of the vocabulary.
COMMON = 6144
SHARED_BITS = 11
ENTRIES = COMMON + (1 << SHARED_BITS)
CLASSES = 64
PLACES = ENTRIES // CLASSES
WIDTH = 12
HIDDEN = 24
AROUND = np.array([-2, -1, 1, 2])
#: An entry outside the text, before its first and after its last word.
EDGE = ENTRIES
#: Vectors of the words around; the hidden layer; classes; the second hidden
#: layer, which also sees the class; places in the class.
SHAPES = (
    (ENTRIES + 1, WIDTH),
    (len(AROUND) * WIDTH, HIDDEN),
    (HIDDEN,),
    (HIDDEN, CLASSES),
    (CLASSES,),
    (HIDDEN, HIDDEN),
    (CLASSES, HIDDEN),
    (HIDDEN, PLACES),
)

#: Where each entry's vector lies in the flat table of vectors.
CELLS = np.arange((ENTRIES + 1) * WIDTH).reshape(-1, WIDTH)


def _groups(texts: pd.Series, size: int = 1 << 18) -> Iterator[list[str]]:
    """The texts in groups of about ``size`` characters, or one longer text."""
    group, held = [], 0
    for text in texts:
        group.append(text or "")
        held += len(group[-1])
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (its 64-bit hash) and ``n``, how often it occurs in all documents."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [hashes[hashes != words.MARK] for hashes in map(words.joined_hashes, _groups(batch["text"]))]
            if found:
                word, n = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"word": word.view(np.int64), "n": n})

    return docs.select("text").mapInPandas(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """The network's entries: which one a word has, and how often each occurs."""

    def __init__(self, common: np.ndarray, counts: np.ndarray):
        """``common``: hashes of the common words; ``counts``: of all entries,
        the common words' first, in the same order."""
        # The mark sorts as one more word, whose entry is the edge.
        known = np.append(common, words.MARK)
        order = np.argsort(known)
        self.sorted = known[order]
        # Entries are dealt to classes by frequency, so each class has common ones.
        rank = np.empty(ENTRIES, np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(ENTRIES)
        self.code = rank % CLASSES * PLACES + rank // CLASSES
        self.common_code = np.append(self.code[: len(common)], EDGE)[order]
        smooth = np.empty(ENTRIES)
        smooth[self.code] = counts + 0.01
        grid = smooth.reshape(CLASSES, PLACES)
        self.log_class = np.log(grid.sum(axis=1) / grid.sum()).astype(np.float32)
        self.log_place = np.log(grid / grid.sum(axis=1, keepdims=True)).astype(np.float32)

    def entries(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry of each word, and whether it shares it. Marks are edges."""
        at = np.searchsorted(self.sorted[1:], hashes, side="right")
        found = self.common_code.take(at)
        shared = np.flatnonzero(self.sorted.take(at) != hashes)
        found[shared] = self.code.take(COMMON + (hashes[shared] >> np.uint64(64 - SHARED_BITS)).astype(np.int64))
        is_shared = np.zeros(len(hashes), bool)
        is_shared[shared] = True
        return found, is_shared


def learn_vocabulary(counted: DataFrame, common: int = COMMON) -> tuple[Vocabulary, DataFrame]:
    """The entries, and the table of all words that share one: ``word`` and
    ``log_share``, the logarithm of its share of the entry. At most ``common``
    words, the most frequent, have entries of their own."""
    top = counted.orderBy(F.desc("n"), "word").limit(common).toPandas()
    counts = np.zeros(ENTRIES)
    counts[: len(top)] = top["n"]
    rare = counted
    if len(top):
        last_n, last_word = int(top["n"].iloc[-1]), int(top["word"].iloc[-1])
        rare = counted.filter((F.col("n") < last_n) | ((F.col("n") == last_n) & (F.col("word") > last_word)))
    rare = rare.withColumn("entry", F.shiftrightunsigned("word", 64 - SHARED_BITS))
    # As many rows as there are shared entries.
    totals = rare.groupBy("entry").agg(F.sum("n").alias("total"))
    held = totals.toPandas()
    counts[COMMON + held["entry"].to_numpy(int)] = held["total"]
    shares = rare.join(F.broadcast(totals), "entry").select("word", F.log(F.col("n") / F.col("total")).alias("log_share"))
    return Vocabulary(top["word"].to_numpy(np.int64).view(np.uint64), counts), shares


def _exp_sums(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The exponentials of all numbers, written over them, and each row's sum."""
    np.exp(raw, out=raw)
    return raw, raw @ np.ones(raw.shape[1], np.float32)


class WindowNetwork:
    def __init__(self, vocabulary: Vocabulary, flat: np.ndarray | None = None):
        if flat is None:
            draw = np.random.default_rng(11)
            flat = np.concatenate([draw.normal(0, 0.2, s).ravel() if len(s) > 1 else np.zeros(s) for s in SHAPES])
        sizes = np.cumsum([int(np.prod(s)) for s in SHAPES])[:-1]
        self.vocabulary = vocabulary
        self.parts = [x.reshape(s).astype(np.float32) for x, s in zip(np.split(flat, sizes), SHAPES)]
        self.past = [np.full(ENTRIES + 1, 0.1, np.float32), *(np.ones_like(p) for p in self.parts[1:])]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts])

    def _forward(self, context: np.ndarray, classes: np.ndarray):
        table, inner, inner_bias, outer, outer_bias, middle, of_class, last = self.parts
        seen = table.take(context, axis=0).reshape(len(context), -1)
        hidden = np.tanh(seen @ inner + inner_bias)
        # Both steps start from the words' frequencies; the network learns the rest.
        first = hidden @ outer + (outer_bias + self.vocabulary.log_class)
        deeper = np.tanh(hidden @ middle + of_class.take(classes, axis=0))
        second = deeper @ last
        second += self.vocabulary.log_place.take(classes, axis=0)
        return seen, hidden, first, deeper, second

    def log_chances(self, context: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """The logarithm of each masked entry's probability between the entries around it."""
        classes, places = np.divmod(entries, PLACES)
        _, _, first, _, second = self._forward(context, classes)
        row = np.arange(len(entries))
        chosen = first[row, classes] + second[row, places]
        return chosen - np.log(_exp_sums(first)[1]) - np.log(_exp_sums(second)[1])

    def step(self, context: np.ndarray, entries: np.ndarray, rate: float) -> None:
        """One step on a batch of masked words. Each weight's rate, and that of
        each word's vector, falls with the slopes it has seen (Adagrad)."""
        table, inner, _, outer, _, middle, _, last = self.parts
        classes, places = np.divmod(entries, PLACES)
        seen, hidden, first, deeper, second = self._forward(context, classes)
        row = np.arange(len(entries))
        error, total = _exp_sums(first)
        error /= total[:, None]
        error[row, classes] -= 1
        finer, total = _exp_sums(second)
        finer /= total[:, None]
        finer[row, places] -= 1
        deep = (finer @ last.T) * (1 - deeper**2)
        inward = (error @ outer.T + deep @ middle.T) * (1 - hidden**2)
        backward = (inward @ inner.T).reshape(-1, WIDTH)
        member = np.zeros((len(entries), CLASSES), np.float32)
        member[row, classes] = 1
        slopes = (
            seen.T @ inward,
            inward.sum(axis=0),
            hidden.T @ error,
            error.sum(axis=0),
            hidden.T @ deep,
            member.T @ deep,
            deeper.T @ finer,
        )
        for part, slope, past in zip(self.parts[1:], slopes, self.past[1:]):
            past += slope**2
            part -= rate * slope / np.sqrt(past)
        around = context.ravel()
        np.add.at(self.past[0], around, (backward**2) @ np.full(WIDTH, 1 / WIDTH, np.float32))
        backward *= (rate / np.sqrt(self.past[0])).take(around)[:, None]
        np.subtract.at(table.reshape(-1), CELLS.take(around, axis=0).ravel(), backward.ravel())


def _masked(entries: np.ndarray, size: int = 1024) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places of words, the entries around each and those at it. Every batch has
    at most ``size`` places, spread over all texts."""
    places = np.flatnonzero(entries != EDGE)
    steps = -(-len(places) // size)
    for first in range(steps):
        some = places[first::steps]
        yield some, entries.take(some[:, None] + AROUND), entries.take(some)


def train_network(docs: DataFrame, vocabulary: Vocabulary, rounds: int = 2, rate: float = 0.15) -> WindowNetwork:
    """The network after ``rounds`` of training on all documents. Each masks
    all words of other documents; together they mask every word once."""
    network = WindowNetwork(vocabulary)
    for turn in range(rounds):
        start = network.flat()

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, seen = WindowNetwork(vocabulary, start), 0
            for batch in batches:
                for group in _groups(batch["text"]):
                    for _, around, masked in _masked(vocabulary.entries(words.joined_hashes(group))[0]):
                        own.step(around, masked, rate)
                        seen += len(masked)
            if seen:
                yield pd.DataFrame({"place": np.arange(len(start)), "weight": own.flat() * np.float64(seen), "seen": seen})

        rows = (
            docs.select("text")
            .filter(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn)
            .mapInPandas(run, "place int, weight double, seen long")
            .groupBy("place")
            .agg((F.sum("weight") / F.sum("seen")).alias("weight"))
            .toPandas()
        )
        if len(rows):
            network = WindowNetwork(vocabulary, rows.sort_values("place")["weight"].to_numpy())
    return network


def score_documents(docs: DataFrame, rounds: int = 2) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (the sum over all words) and
    ``per_word`` for every row.

    A NULL text, or one without words, has sum 0 and no value per word.
    Repeated rows are all kept, with equal scores. Needs ``doc_id`` and
    ``text``; other columns are ignored. An empty table gives no rows.
    """
    vocabulary, shares = learn_vocabulary(tables.settled(count_words(docs)))
    network = train_network(docs, vocabulary, rounds)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The sum over each text's entries, and its words that share theirs."""
        for batch in batches:
            sums, lengths, rare = [], [], []
            for group in _groups(batch["text"]):
                hashes = words.joined_hashes(group)
                entries, shared = vocabulary.entries(hashes)
                chances = np.zeros(len(hashes))
                for places, around, masked in _masked(entries):
                    chances[places] = network.log_chances(around, masked)
                # Each text begins after the second of two marks.
                starts = np.flatnonzero(entries == EDGE)[1:-1:2]
                sums.append(np.add.reduceat(chances, starts))
                lengths.append(np.add.reduceat((entries != EDGE).astype(np.int64), starts))
                ends = np.cumsum(np.add.reduceat(shared.astype(np.int64), starts))
                rare += np.split(hashes[shared].view(np.int64), ends[:-1])
            if sums:
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"],
                        "n_words": np.concatenate(lengths),
                        "log_likelihood": np.concatenate(sums),
                        "rare": rare,
                    }
                )

    # Numbered after it is written, so the numbers stay when a task runs again.
    scored = tables.settled(
        docs.select("doc_id", "text").mapInPandas(
            run, "doc_id long, n_words long, log_likelihood double, rare array<long>"
        )
    ).withColumn("row", F.monotonically_increasing_id())
    within = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(shares, "word")
        .groupBy("row")
        .agg(F.sum("log_share").alias("within"))
    )
    total = F.col("log_likelihood") + F.coalesce("within", F.lit(0.0))
    return (
        scored.join(within, "row", "left")
        .select("doc_id", "n_words", total.alias("log_likelihood"))
        .withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pseudo-likelihood of all documents."""
    return score_documents(tables.documents(spark, sf_dir))
