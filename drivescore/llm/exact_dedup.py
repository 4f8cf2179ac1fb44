"""Exact de-duplication by naming blocks of text with integers.

A text without its white space is cut into blocks of fixed size.  The distinct
blocks are sorted and each takes its place in the order as its integer name.
Then adjacent names are paired and the pairs named in the same way, until one
name stands for the whole text.  Two texts of as many levels have the same
name if and only if they are equal: no step trusts a hash.

A block travels whole only once, to be compared with the blocks of equal hash.
Later steps carry its hash, and the text only where two different blocks share
one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivescore.llm.text import number_rows
from drivescore.session import checkpointed

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK_CHARS = 4096


def without_white_space(text: str | Column) -> Column:
    """The text less its spaces and the controls 9 to 13; empty for NULL."""
    return F.coalesce(F.translate(text, WHITE_SPACE, ""), F.lit(""))


def _blocks(text: Column, size: int) -> Column:
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    return F.when(text == "", F.array(F.lit(""))).otherwise(cut)


def _name(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """(row, at, size, name): ``name`` is the place of ``keys`` among the distinct ones, in order."""
    names = checkpointed(pieces.select(*keys).distinct().sort(*keys)
                         .withColumn("name", F.monotonically_increasing_id()))
    same = [pieces[k].eqNullSafe(names[k]) for k in keys]
    return checkpointed(pieces.join(names, same).select("row", "at", "size", "name"))


def identify(documents: DataFrame) -> DataFrame:
    """(row, level, name) for rows of (row, keys); equal pairs mean equal texts."""
    levels = max(documents.agg(F.max(F.size("keys"))).first()[0] or 1, 1)
    pieces = documents.select("row", F.size("keys").alias("size"), F.posexplode("keys"))
    named = _name(pieces.select("row", F.col("pos").alias("at"), "size", "col.hash", "col.text"),
                  ["hash", "text"])
    level, whole = 0, None
    while True:
        done = named.filter("size = 1").select("row", F.lit(level).alias("level"), "name")
        whole = done if whole is None else whole.union(done)
        if levels == 1:
            return whole
        even = F.col("at") % 2 == 0
        pairs = (named.filter("size > 1").groupBy("row", F.shiftright("at", 1).alias("pair"))
                 .agg(F.first(F.ceil(F.col("size") / 2)).alias("size"),
                      F.max(F.when(even, F.col("name"))).alias("left"),
                      F.max(F.when(~even, F.col("name"))).alias("right")))
        named = _name(pairs.withColumnRenamed("pair", "at"), ["left", "right"])
        level, levels = level + 1, (levels + 1) // 2


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 block_chars: int = BLOCK_CHARS,
                 hash_block: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per row of ``docs`` with its group of equal texts.

    Texts are equal if they differ in white space only; a NULL text is empty,
    and all empty texts are equal.  Of a group, the row with the most code
    points stays, then the one with the smallest id (NULL last), then the
    first in the table, so of rows that are repeated whole one stays.

    Columns: ``row`` (see ``number_rows``), ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256`` (of the text without white space).
    """
    rows = number_rows(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "row")
    rows = rows.select("row", "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
                       without_white_space("text").alias("text"))
    blocks = rows.select(F.explode(_blocks(F.col("text"), block_chars)).alias("block"))
    shared = (blocks.select(hash_block(F.col("block")).alias("hash"), "block").distinct()
              .groupBy("hash").count().filter("count > 1"))
    # Two different blocks meet in a 64-bit hash about once in 10^19 pairs.
    ambiguous = [r["hash"] for r in shared.select("hash").collect()]

    def key(block: Column) -> Column:
        text_too = F.when(hash_block(block).isin(ambiguous), block) if ambiguous else F.lit(None)
        return F.struct(hash_block(block).alias("hash"), text_too.cast("string").alias("text"))

    known = checkpointed(rows.select(
        "row", "doc_id", "n_chars", F.sha2("text", 256).alias("text_sha256"),
        F.transform(_blocks(F.col("text"), block_chars), key).alias("keys")))
    named = known.drop("keys").join(identify(known.select("row", "keys")), "row")
    best = F.min_by(F.struct("doc_id", "row"),
                    F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row"))
    # Stored, as Spark splits a group's rows in a join only if both sides are exchanged for it.
    groups = checkpointed(named.groupBy("level", "name").agg(
        best.alias("best"), F.count(F.lit(1)).alias("group_size")))
    return named.join(groups, ["level", "name"]).select(
        "row", "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")
