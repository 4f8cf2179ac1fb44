"""The operators of this package applied to the tables of a data folder.

Every job takes ``(spark, data_dir)`` and reads its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivescore.llm import (
    chat,
    exact_dedup,
    language,
    mixing,
    packing,
    passages,
    quality,
    resampling,
    sharding,
    simhash,
    similar_texts,
)
from drivescore.llm.text import NothingLabelled

# Every fourth document is held out from language training, by the checksum of its id.
LANGUAGE_FOLDS = 4
LANGUAGE_HELD_OUT = 2
# Every fifth document is held out from quality training.
QUALITY_FOLDS = 5
QUALITY_HELD_OUT = 0
GOOD_SCORE = 0.3
UNKNOWN_SCORE = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
RESAMPLED_PERCENT = 10
RESAMPLING_SEED = 2024


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the checksum of its id, written as text, by remainder."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with a quarter held out from training.

    Without any labelled document no language is known, and all are ``und`` with score 0.
    """
    docs = documents(spark, data_dir)
    held_out = F.coalesce(fold("doc_id", LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT, F.lit(False))
    try:
        found = language.language_of(language.train(docs.filter(~held_out)), "text")
    except NothingLabelled:
        found = F.struct(F.lit(language.UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("language"))
            .select("doc_id", "held_out", "language.*"))


def deduplicate_exactly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are equal but for white space and mark the one that stays."""
    return exact_dedup.exact_groups(documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and group those within two differing bits."""
    return simhash.near_groups(documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources by weight, as many words in sum as the table has."""
    return mixing.mix_sources(documents(spark, data_dir), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in a batch of like length."""
    return packing.pack(documents(spark, data_dir)).drop("row")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into shards of near equal bytes."""
    placed = sharding.assign_shards(documents(spark, data_dir), SHARDS).drop("row")
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format whole conversations from rows of (conv_id, turn, role, text).

    Returns what the formatted text says when it is read back: the turns and
    the text under the loss mask, as counts and digests.
    """
    shown = chat.render(chat.fold_events(chat.message_events(turns)))
    read = shown.select("conv_id", chat.parse(F.col("formatted")).alias("turns"),
                        chat.learned_text(F.col("segments")).alias("learned"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, with a fifth held out from training.

    Without any labelled document nothing is known, and all score 0.5.
    """
    docs = documents(spark, data_dir)
    labels = (spark.read.parquet(f"{data_dir}/labels.parquet")
              .filter(fold("doc_id", QUALITY_FOLDS) != QUALITY_HELD_OUT))
    try:
        score = quality.quality_of(quality.train(docs, labels), "text")
    except NothingLabelled:
        score = F.lit(UNKNOWN_SCORE)
    held_out = F.coalesce(fold("doc_id", QUALITY_FOLDS) == QUALITY_HELD_OUT, F.lit(False))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the words of every passage that an earlier place has already."""
    kept = passages.remove_repeats(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def link_similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share nine tenths of their three-word shingles."""
    return similar_texts.similar_groups(documents(spark, data_dir)).drop("row")


def resample_toward_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the benchmark's texts being likeliest."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    drawn = resampling.resample(documents(spark, data_dir), benchmark, RESAMPLED_PERCENT,
                                RESAMPLING_SEED)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
