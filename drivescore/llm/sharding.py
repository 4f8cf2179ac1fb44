"""Shards of equal bytes by histogram sort.

Rows get a key, and each shard takes a range of keys.  The range boundaries
are found by counting: the bytes below thousands of candidate boundaries are
summed exactly over all partitions, and the candidates around each boundary
that is not yet close enough are refined, until all meet the tolerance.  Rows
then move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivescore.llm.text import number_rows
from drivescore.operators.sequence import rank_by_hash
from drivescore.session import checkpointed

# A boundary may be off by this share of a shard's bytes.
TOLERANCE = 0.005
# A group of equal texts is split between shards only if it is larger than this share of a shard.
WHOLE_GROUP_SHARE = 0.05

# A key has 39 bits of the text's hash, then 24 bits of the id's hash.
_ID_BITS = 24
_KEY_BITS = 63
# Bits that are left to refine after each round of counting.
_ROUNDS = (50, 37, _ID_BITS, 12, 0)


def find_splitters(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Ascending keys that start shards 1 to ``shards - 1``, for rows of (key, size)."""
    total = int(rows.agg(F.sum("size")).first()[0] or 0)
    if not total:
        return [0] * (shards - 1)
    goals = {j: total * j / shards for j in range(1, shards)}
    start = dict.fromkeys(goals, 0)  # key at which the range under refinement starts
    below = dict.fromkeys(goals, 0)  # bytes of all smaller keys
    found: dict[int, int] = {}
    known = _KEY_BITS
    for shift in _ROUNDS:
        in_range = F.shiftright("key", known).isin(sorted({start[j] >> known for j in goals}))
        # Non-empty candidates of the ranges that still contain a boundary.
        counted = sorted((r["bin"], int(r["bytes"])) for r in rows.filter(in_range).groupBy(
            F.shiftright("key", shift).alias("bin")).agg(F.sum("size").alias("bytes")).collect())
        for j, goal in list(goals.items()):
            sums = below[j]
            for bin_, size in (b for b in counted if b[0] >> known - shift == start[j] >> known):
                if sums + size >= goal:
                    break
                sums += size
            edge, off = min((bin_ << shift, goal - sums), (bin_ + 1 << shift, sums + size - goal),
                            key=lambda x: x[1])
            whole = shift == _ID_BITS and size <= WHOLE_GROUP_SHARE * total / shards
            if off <= tolerance * total / shards or whole or not shift:
                found[j] = edge
                del goals[j]
            else:
                start[j], below[j] = bin_ << shift, sums
        known = shift
        if not goals:
            break
    return [found[j] for j in range(1, shards)]


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text",
                  tolerance: float = TOLERANCE) -> DataFrame:
    """One row per row of ``docs`` with its shard and place in the shard.

    A row's size is the UTF-8 bytes of its text (none for NULL) plus 1, for a
    line end.  Shards are near equal in bytes.  Equal texts share a shard,
    unless their group is so large that shards would become unequal.  The
    places in a shard are in random but repeatable order.

    Columns: ``row`` (see ``number_rows``), ``doc_id``, ``size``,
    ``text_crc32`` (0 for NULL), ``shard``, ``slot`` (from 0, gapless).
    """
    words = F.coalesce(F.col(text), F.lit(""))
    text_bits = F.shiftleft(F.shiftrightunsigned(F.xxhash64(words), 64 - _KEY_BITS + _ID_BITS),
                            _ID_BITS)
    id_bits = F.shiftrightunsigned(F.xxhash64(F.col(doc_id)), 64 - _ID_BITS)
    rows = checkpointed(number_rows(docs, "_row").select(
        F.col("_row").alias("row"), F.col(doc_id).alias("doc_id"),
        (F.octet_length(words) + 1).cast("long").alias("size"),
        F.crc32(words.cast("binary")).alias("text_crc32"),
        text_bits.bitwiseOR(id_bits).alias("key")))
    placed = rows.select("*", _shard(F.col("key"), find_splitters(rows, shards, tolerance))
                         .alias("shard"), F.xxhash64("key").alias("order"))
    return rank_by_hash(placed, ["shard"], "order", ["row"], "slot").drop("key", "order")


def _shard(key: Column, splitters: list[int]) -> Column:
    return sum(((key >= F.lit(s).cast("decimal(20,0)")).cast("int") for s in splitters), F.lit(0))
