"""Prepare a corpus for training: each stage reads the documents that the one before kept.

``run`` applies the stages to the documents of a data folder.  Every stage
but the last returns documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivescore.llm import exact_dedup, jobs, language, mixing, packing, simhash
from drivescore.llm.text import NothingLabelled, number_rows
from drivescore.session import run_dir

# A text of which known languages explain a smaller share has no language.
MIN_LANGUAGE_SCORE = 0.2


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, or with underscores before it a name that no column has, whatever its case."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def _with_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents that ``decisions`` (row, ...) names, by their place in the stored table."""
    row = _unused(docs, "row")
    return number_rows(docs, row).join(decisions.withColumnRenamed("row", row), row).drop(row)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled ones have.

    Without any labelled document all those with letters stay.
    """
    try:
        filters = language.train(docs)
    except NothingLabelled:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    name = _unused(docs, "found")
    found = docs.withColumn(name, language.language_of(filters, "text"))
    return found.filter((F.col(f"{name}.lang_pred") != language.UNDETERMINED)
                        & (F.col(f"{name}.score") >= MIN_LANGUAGE_SCORE)).drop(name)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of all that are equal but for white space."""
    return _with_decisions(docs, exact_dedup.exact_groups(docs).filter("kept").select("row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _with_decisions(docs, simhash.near_groups(docs).filter("kept").select("row"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents to its weight; a document may come up to three times."""
    copies = _unused(docs, "copies")
    mixed = mixing.mix_sources(docs, jobs.SOURCE_WEIGHTS).filter("copies > 0")
    repeated = _with_decisions(docs, mixed.select("row", F.col("copies").alias(copies)))
    each = F.explode(F.sequence(F.lit(1), F.col(copies).cast("int")))
    return repeated.withColumn(copies, each).drop(copies)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts with their batch, place in the batch and padded length."""
    placed = packing.pack(docs).drop("doc_id")
    return _with_decisions(docs.select("doc_id", "text"), placed)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages; each result is written to the shared folder and read back."""
    docs, folder = jobs.documents(spark, data_dir), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
