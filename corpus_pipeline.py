"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, written as Parquet in between:
documents without a main language go, recurring lines are removed, one of each
group of near-duplicates stays, documents with benchmark passages go, and the
rest is packed into token sequences along a space-filling curve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendscope.llm import decontamination, language, linededup, packing, simhash, tables, tokens
from spendscope.sources import store


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents packed into sequences of 1024 ids."""
    return packing.pack_along_curve(docs, tokens.rank_file())


STAGES = [
    ("language", language.keep_identified),
    ("recurring lines", linededup.strip_recurring_lines),
    ("near-duplicates", simhash.keep_one_of_each),
    ("benchmark passages", decontamination.drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of the folder; the last one's
    result. Tables between the stages stay in the session's output folder."""
    root = f"{store.dataset_root(spark, sf_dir)}/corpus"
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store.publish(stage(spark, docs, sf_dir), root, name.replace(" ", "_"))
    return docs
