"""Preparing a training corpus: five steps from raw documents to packed sequences.

Each step takes and returns a table of documents; the last returns where every piece of the
remaining texts goes. ``run`` writes each step's result before the next begins, so a lost
executor or a failed step never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfold.llm.decontamination import drop_leaked
from sparkfold.llm.line_dedup import drop_shared_lines
from sparkfold.llm.near_dedup import drop_near_copies
from sparkfold.llm.packing import pack_documents, read_tokenizer
from sparkfold.llm.quality import fit_bands, judge_quality
from sparkfold.llm.saved import saved
from sparkfold.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without empty, repetitive or incompressible texts.

    Most short texts are good ones, so length alone rejects none: limits for their size tell.
    """
    bands = fit_bands(docs, read_table(spark, sf_dir, "labels"), min_words=1)
    return judge_quality(docs, min_words=1, bands=bands).where("kept").select(*docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without lines that many documents share."""
    return drop_shared_lines(docs).select(*docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree by 80 percent."""
    return drop_near_copies(docs)


def remove_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that hold an item of the benchmark."""
    return drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of text in sequences of 2048 tokens."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", remove_shared_lines),
    ("near-duplicate removal", remove_near_copies),
    ("benchmark decontamination", remove_test_items),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
