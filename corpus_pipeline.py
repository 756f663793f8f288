"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, data_dir)`` and works on what the stage before
it kept. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.contamination import find_passages
from linkrank.llm.language import UNKNOWN, identify, learned_network, least_clean_score
from linkrank.llm.near_duplicates import near_duplicate_groups
from linkrank.llm.packing import pack_documents
from linkrank.llm.repeated_text import cut_repeated
from linkrank.llm.tables import written
from linkrank.llm.token_counts import tokenizer_definition
from linkrank.session import table_path

#: Word ids that a worker remembers while packing, beside what is left of earlier stages.
KNOWN_WORDS = 200_000


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Those ``docs`` whose ``doc_id`` isn't in ``dropped``.

    The ids are stored first, so their size is known when the join is planned:
    few ids go to the texts, and only very many make the texts move.
    """
    return docs.join(written(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble no known language as much as labelled ones do.

    All stay if no language is known to learn from.
    """
    net = learned_network(docs)
    if net is None:
        return docs
    found = written(identify(docs, net), "languages")
    rejected = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < least_clean_score(docs, found)))
    return without(docs, rejected)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near-duplicates."""
    return without(docs, near_duplicate_groups(docs).where("NOT kept"))


def without_repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long repeated strings out of the texts; drop documents of which only white space is left."""
    cut = cut_repeated(docs).where(F.col("text").rlike(r"\S"))
    size = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return cut if size is None else cut.withColumn("n_chars", size)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of test questions or answers."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return without(docs, find_passages(docs, benchmark).where(F.size("hit_spans") > 0))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of equal length."""
    return pack_documents(docs, tokenizer_definition("word_bpe_49k.json"), known_words=KNOWN_WORDS)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_text", without_repeated_text),
    ("contamination", without_benchmark_text),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each one's result is written before the next reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
