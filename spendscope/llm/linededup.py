"""Remove lines whose template recurs across documents.

Lines are sorted into a tree of fixed depth: first by their number of words,
then by their leading words, with words that hold digits generalised. Fields
without digits are found by leaving parts of a line open: any one word of a
short line, any two quarters of a longer one. The leading words can be
open too, for lines that begin with a name. Lines that agree in the rest share
a template.

A template recurs if different documents have it. Copies of one document,
edited or not, are not different: what only they share is left to the removal
of duplicate documents, and their text stays whole here. Documents are told
apart by a sample of their words, compared with that of one document that
stands for the template.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import tables

#: Lines under this many words have one open word, others two open quarters.
SHORT = 12
#: Words of a document that its sample holds.
SAMPLE = 32
#: Shares of each text's rows that are joined apart, for texts with many copies.
SPREAD = 16


def line_templates(line: Column, least_words: int) -> Column:
    """Hashes of a line's templates: one for each open word from five words
    on, or for each two open quarters from ``SHORT`` words on; shorter lines have
    themselves. NULL for lines under ``least_words`` words."""
    # Few lines have digits; the others skip the costly replacement.
    plain = F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"[^\s0-9]*+[0-9]\S*+", "0")).otherwise(line)
    split = F.split(F.trim(plain), " ")

    def one_open(found: Column) -> Column:
        place = F.sequence(F.lit(1), F.size(found))
        return F.transform(
            place,
            lambda i: F.xxhash64(F.size(found), i, F.slice(found, 1, i - 1), F.slice(found, i + 1, F.size(found))),
        )

    def two_open(found: Column) -> Column:
        size = F.size(found)
        edges = [F.floor(size * i / 4).cast("int") for i in range(5)]
        quarters = F.array(size, *[F.hash(F.slice(found, a + 1, b - a)) for a, b in zip(edges, edges[1:])])
        return F.transform(
            F.array(quarters),
            lambda q: F.array(*[F.xxhash64(q[0], F.lit(a), q[a], F.lit(b), q[b]) for a, b in combinations(range(1, 5), 2)]),
        )[0]

    def templates(found: Column) -> Column:
        return (
            F.when(F.size(found) >= SHORT, two_open(found))
            .when(F.size(found) >= 5, one_open(found))
            .when(F.size(found) >= least_words, F.array(F.xxhash64(found)))
        )

    # A lambda binds its argument once, so words are split once.
    return F.transform(F.array(split), templates)[0]


def word_sample(text: Column) -> Column:
    """The ``SAMPLE`` smallest hashes of the text's words: the same words in
    every document that has them."""
    hashes = F.transform(F.split(F.translate(text, "\n", " "), " "), lambda word: F.hash(word))
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SAMPLE)


def sample_likeness(left: Column, right: Column) -> Column:
    """The share of words that two documents have in common, by their samples."""
    return F.transform(
        F.array(F.slice(F.sort_array(F.array_union(left, right)), 1, SAMPLE)),
        lambda both: F.size(F.array_intersect(F.array_intersect(both, left), right)) / F.size(both),
    )[0]


def recurring_templates(having: DataFrame, samples: DataFrame, least_documents: int, copy: float) -> DataFrame:
    """Each ``template`` in ``having`` (``content``, ``template``) that at least
    ``least_documents`` documents have: the first by ``content``, and others
    that share less than ``copy`` of its words by ``samples``."""
    firsts = having.groupBy("template").agg(F.min("content").alias("first"))
    others = having.join(firsts, "template").filter("content <> first").distinct()
    different = (
        others.select("first", "content")
        .distinct()
        .join(samples, "content")
        .join(samples.select(F.col("content").alias("first"), F.col("sample").alias("first_sample")), "first")
        .filter(sample_likeness(F.col("sample"), F.col("first_sample")) < copy)
        .select("first", "content")
    )
    return (
        others.join(different, ["first", "content"], "left_semi")
        .groupBy("template")
        .count()
        .filter(F.col("count") >= least_documents - 1)
        .select("template")
    )


def drop_recurring_lines(docs: DataFrame, least_words: int = 3, least_documents: int = 3, copy: float = 0.5) -> DataFrame:
    """``docs`` without the lines whose template recurs, in all documents.

    A template recurs if at least ``least_documents`` documents have it that
    are no copies of each other; documents that share ``copy`` of their words
    or more count as copies. Lines under ``least_words`` words stay. A NULL
    text stays NULL; a text may become empty. Rows and all other columns are
    kept, and equal texts are treated alike whatever their ids. Needs
    ``doc_id`` and ``text``.
    """
    texts = tables.settled(
        docs.filter("text IS NOT NULL").select(
            F.xxhash64("text").alias("content"),
            word_sample(F.col("text")).alias("sample"),
            F.transform(F.split("text", "\n"), lambda line: line_templates(line, least_words)).alias("lines"),
        )
    ).withColumn("row", F.monotonically_increasing_id())
    # Row numbers take less room in a shuffle than hashes do. Most templates
    # end here, so only few rows are looked at further.
    found = texts.select("row", F.posexplode("lines").alias("place", "templates")).select(
        "row", "place", F.explode("templates").alias("template")
    )
    frequent = found.groupBy("template").count().filter(F.col("count") >= least_documents).select("template")
    having = tables.settled(
        found.join(frequent, "template", "left_semi")
        .join(texts.select("row", "content"), "row")
        .select("content", "place", "template")
        .distinct()
    )
    samples = texts.select("content", "sample").dropDuplicates(["content"])
    recurring = recurring_templates(having.select("content", "template"), samples, least_documents, copy)
    dropped = (
        having.join(recurring, "template", "left_semi")
        .groupBy("content")
        .agg(F.collect_set("place").alias("places"))
        .select("content", "places", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("share"))
    )
    kept = F.transform(
        F.array(F.split(docs["text"], "\n")),
        lambda lines: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped["places"]), lambda place: lines[place]
            ),
            "\n",
        ),
    )[0]
    text = F.when(dropped["places"].isNull(), docs["text"]).otherwise(kept).alias("text")
    same = (F.xxhash64(docs["text"]) == dropped["content"]) & (
        F.pmod(F.hash(docs["doc_id"]), F.lit(SPREAD)) == dropped["share"]
    )
    return docs.join(dropped, same, "left").select(
        *[text if name == "text" else docs[name] for name in docs.columns]
    )


def documents_without_recurring_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without their recurring lines."""
    return drop_recurring_lines(tables.documents(spark, sf_dir))


def strip_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their recurring lines removed and their length counted anew."""
    return drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
