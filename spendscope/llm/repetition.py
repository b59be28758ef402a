"""Find stretches of text that repeat themselves with a period, and cut them
down to their first period.

A run of period p is a diagonal of the table that compares a text's words with
each other: every word equals the one p before it. The text is read once per
range of lags, in blocks of words. A block's earlier occurrences within that
range put their lags on the list of active ones or make an active lag's match
longer; a lag that the next block does not continue has ended, and its run is
kept if it is long enough. Only equal blocks are ever looked at, so the work
stays near the text's length, also where one word fills all of it: a block has
fewer lags in its range than four times its own words.

Many texts are laid end to end and read together. Each is closed by a word that
occurs nowhere else, so no run crosses from one text to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.words import mixed

#: Lags below this are compared word by word.
_SHORT_LAGS = 8
#: Words of the texts that are read together; a longer text is read alone.
_WORDS_AT_ONCE = 1 << 19
_BYTES_AT_ONCE = 1 << 22

FOUND = "starts array<long>, lengths array<long>, periods array<long>, collapsed string"


def _stretches(match: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one places of the stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], match, [False]]).view(np.int8)))
    return edges[::2], edges[1::2]


def _equal_blocks(names: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that begin at a multiple of their size, each with the lag of
    every equal stretch that begins 2 to 4 blocks before it (4 excluded).
    ``names`` has a number for the ``block`` words from each place on."""
    at = np.arange(2 * block, len(names), block)
    low = np.uint64((1 << len(names).bit_length()) - 1)
    places = np.arange(len(names), dtype=np.uint64)
    # Sorted by name, then by place: the top bits name the words.
    keys = np.sort(names & ~low | places)
    top = names[at] & ~low
    first = np.searchsorted(keys, top | np.maximum(at - 4 * block + 1, 0).astype(np.uint64))
    count = np.searchsorted(keys, top | (at - 2 * block).astype(np.uint64), side="right") - first
    here = np.repeat(at, count)
    nth = np.arange(len(here)) - np.repeat(np.cumsum(count) - count, count)
    earlier = (keys[np.repeat(first, count) + nth] & low).astype(np.int64)
    same = names[here] == names[earlier]
    return here[same], (here - earlier)[same]


def _extended(names: list[np.ndarray], first: np.ndarray, end: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Matches from ``first`` to ``end`` at ``lag``, made longer on both sides
    by less than one block, in steps that halve."""
    for power in range(len(names) - 2, -1, -1):
        step, known = 1 << power, names[power]
        back = first - step
        fits = back >= lag
        first = np.where(fits & (known[back * fits] == known[(back - lag) * fits]), back, first)
        fits = end < len(known)
        end = np.where(fits & (known[end * fits] == known[(end - lag) * fits]), end + step, end)
    return first, end


def periodic_runs(words: np.ndarray, longest_lag: int, least: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, by start and period.

    ``words`` holds a 64-bit number per word. A run is a stretch with smallest
    period p, at least ``least`` words and two periods long, that no
    neighbouring word extends with the same period.
    """
    firsts, ends, lags = [], [], []

    def keep(first: np.ndarray, end: np.ndarray, lag: np.ndarray) -> None:
        long = end - first >= np.maximum(least - lag, lag)
        firsts.append(first[long] - lag[long])
        ends.append(end[long])
        lags.append(lag[long])

    for lag in range(1, min(_SHORT_LAGS, longest_lag + 1, len(words))):
        first, end = _stretches(words[lag:] == words[:-lag])
        keep(first + lag, end + lag, np.full(len(first), lag))
    # names[k] has a number for the 2**k words from each place on.
    names, block = [words], 1
    while 2 * block <= longest_lag and 2 * block < len(words):
        if 2 * block >= _SHORT_LAGS:
            at, lag = _equal_blocks(names[-1], block)
            order = np.lexsort((at, lag))
            at, lag = at[order], lag[order]
            # A lag stays active from one block to the next.
            begins = np.ones(len(at), bool)
            begins[1:] = (lag[1:] != lag[:-1]) | (at[1:] != at[:-1] + block)
            last = np.append(begins[1:], True)[: len(at)]
            keep(*_extended(names, at[begins], at[last] + block, lag[begins]), lag[begins])
        known = names[-1]
        names.append(mixed(mixed(known[:-block]) + known[block:]))
        block *= 2
    first, end, lag = map(np.concatenate, (firsts, ends, lags)) if firsts else [np.zeros(0, np.int64)] * 3
    # A stretch also repeats at the multiples of its smallest period.
    order = np.lexsort((lag, end, first))
    first, end, lag = first[order], end[order], lag[order]
    smallest = np.ones(len(first), bool)
    smallest[1:] = (first[1:] != first[:-1]) | (end[1:] != end[:-1])
    first, end, lag = first[smallest], end[smallest], lag[smallest]
    order = np.lexsort((lag, first))
    return first[order], (end - first)[order], lag[order]


def _read_together(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Texts in groups of about equal length, each of bounded size."""
    group, held = [], 0
    for i in np.argsort(sizes, kind="stable"):
        if group and (held + sizes[i] > _WORDS_AT_ONCE or sizes[i] > 2 * sizes[group[0]] + 16):
            yield np.array(group)
            group, held = [], 0
        group.append(i)
        held += sizes[i] + 1
    if group:
        yield np.array(group)


def runs_of_texts(texts: list[list[bytes]], least: int = 12) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The runs of each list of words, as by :func:`periodic_runs`."""
    sizes = np.array([len(words) for words in texts], np.int64)
    found = [(np.zeros(0, np.int64),) * 3] * len(texts)
    for group in _read_together(sizes):
        if sizes[group[-1]] < least:
            continue
        begins = np.concatenate([[0], np.cumsum(sizes[group] + 1)])
        line = np.empty(begins[-1], np.int64)
        for i, begin in zip(group, begins):
            line[begin : begin + sizes[i]] = np.fromiter(map(hash, texts[i]), np.int64, sizes[i])
        line[begins[1:] - 1] = mixed(np.arange(1, len(group) + 1, dtype=np.uint64)).view(np.int64)
        start, length, period = periodic_runs(line.view(np.uint64), int(sizes[group[-1]]) // 2, least)
        cuts = np.searchsorted(start, begins)
        for i, begin, low, high in zip(group, begins, cuts, cuts[1:]):
            found[i] = (start[low:high] - begin, length[low:high], period[low:high])
    return found


def kept_words(size: int, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which words no run holds after its first period."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return np.cumsum(change[:-1]) == 0


def _parts(texts: pd.Series) -> Iterator[pd.Series]:
    """The texts in order, a few million bytes at a time: split words take many
    times the memory of their text."""
    ends = texts.str.len().fillna(0).cumsum() // _BYTES_AT_ONCE
    for _, part in texts.groupby(ends.to_numpy()):
        yield part


def find_repetition(text: Column, least: int = 12) -> Column:
    """The runs of each text and the text without their repeated words.

    A struct of ``starts``, ``lengths`` and ``periods``, counted in words from
    0, and ``collapsed``, the words that stay, joined by single spaces. Words
    are parted by ASCII white space. A NULL or empty text has no runs and
    collapses to an empty text.
    """

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for part in _parts(texts):
            split = [(text or b"").split() for text in part]
            for words, found in zip(split, runs_of_texts(split, least)):
                if len(found[0]):
                    words = [words[i] for i in np.flatnonzero(kept_words(len(words), *found))]
                rows.append((*found, b" ".join(words).decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])

    return find(text.cast("binary"))


def collapse_repetition(docs: DataFrame, least: int = 12) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row.

    ``runs`` is an array of (``start``, ``length``, ``period``), by start and
    period. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Repeated rows are treated one by one, and an empty table gives no rows.
    """
    found = docs.select("doc_id", find_repetition(F.col("text"), least).alias("found"))
    zipped = F.arrays_zip("found.starts", "found.lengths", "found.periods")
    return found.select(
        "doc_id", zipped.cast("array<struct<start:long,length:long,period:long>>").alias("runs"), "found.collapsed"
    )


def describe_runs(collapsed: DataFrame) -> DataFrame:
    """One line per document: how many runs it has, its longest run (ties: the
    first, then the shorter period) and digests of all runs and of what stays.
    ``exponent_milli`` is how often the longest run repeats, in thousandths."""
    order = F.transform(
        "runs",
        lambda r: F.struct(
            r["length"].alias("length"), (-r["start"]).alias("early"), (-r["period"]).alias("short"), r.alias("run")
        ),
    )
    longest = F.array_max(order)["run"]
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.array_join(listed, "").alias("listed"), "collapsed"
    ).select(
        "doc_id",
        "n_runs",
        "longest.*",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
