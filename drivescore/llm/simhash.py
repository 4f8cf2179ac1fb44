"""Near-duplicates by SimHash, found with covering hash tables.

Ordinary bit sampling finds a close pair of fingerprints with some chance.
The masks used here are built so that every pair within the radius agrees on
all bits of at least one mask: each bit position carries a label of
``radius + 1`` bits, and a mask keeps the positions whose label has an odd
overlap with the mask's number.  For any ``radius`` positions some number
overlaps evenly with all their labels, and that mask ignores them all.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivescore.llm.components import connected_components
from drivescore.llm.text import number_rows
from drivescore.session import checkpointed

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: each bit is set if over half of the shingles' hashes set it.

    Only A to Z are lower-cased.  A text of fewer words is one shingle, and a
    text without words, or NULL, has fingerprint 0.
    """
    tokens = _WORD.findall(text.encode("utf-8", "surrogatepass").lower()) if text else []
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    span = min(shingle_words, len(tokens)) - 1
    ends = ends[span:].tolist()
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(ends), _CHUNK):
        pairs = zip(starts[i:i + _CHUNK], ends[i:i + _CHUNK], strict=False)
        hashes = [xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in pairs]
        octets = np.array(hashes, np.uint64).astype(">u8").view(np.uint8)
        votes += np.unpackbits(octets).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(ends)).tobytes(), "big")


def simhash_of(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed LONG."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts],
                                  np.uint64).view(np.int64))

    return fingerprint(text)


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def covering_masks(radius: int) -> list[int]:
    """Masks of which any two fingerprints within ``radius`` bits agree on one at least."""
    numbers = range(1, 1 << (radius + 1))
    labels = [numbers[i % len(numbers)] for i in range(BITS)]
    return [sum(1 << i for i, label in enumerate(labels) if (label & v).bit_count() % 2)
            for v in numbers]


def close_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (``print``) within ``radius`` bits.

    ``radius`` is 1 or 2.  Fingerprints that share a table's bucket are
    compared without forming pairs: two of them differ in at most 2 bits if
    and only if some value lies within one bit of both.  Each fingerprint
    lists the values within one bit of it that lie in the bucket; at most 65
    fingerprints can meet at a value, and they are linked to the smallest one.
    With radius 1 they meet at a member's own value.  Close pairs may be linked
    through others, so the components, not the links, are complete.
    """
    if radius not in (1, 2):
        raise ValueError("radius has to be 1 or 2")
    masks = covering_masks(radius)
    keys = F.array(*[F.col("print").bitwiseAND(F.lit(_signed(m))) for m in masks])
    buckets = prints.select("print", F.posexplode(keys).alias("table", "key"))
    crowded = (buckets.groupBy("table", "key").agg(F.min("print").alias("low"),
                                                   F.max("print").alias("high"))
               .filter("low <> high").select("table", "key"))
    members = buckets.join(crowded, ["table", "key"], "left_semi")
    flips = F.array(*[F.array(*[F.lit(_signed(f)) for f in
                                [0, *(1 << i for i in range(BITS) if not m >> i & 1)]])
                      for m in masks])
    near = members.select("print", "table", F.explode(F.transform(
        F.element_at(flips, F.col("table") + 1),
        lambda f: F.struct(F.col("print").bitwiseXOR(f).alias("value"), (f == 0).alias("own")))))
    met = (near.groupBy("table", "col.value")
           .agg(F.collect_set("print").alias("prints"), F.max("col.own").alias("own"))
           .filter((F.size("prints") > 1) & (F.lit(radius == 2) | F.col("own"))))
    return met.select(F.explode("prints").alias("a"), F.array_min("prints").alias("b"))


def near_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per row of ``docs`` with its fingerprint and group of near-duplicates.

    Two rows are linked if their fingerprints differ in at most ``radius``
    bits; a group is all that links reach.  NULL and empty texts have
    fingerprint 0 and are linked like any other.  Of a group, the row with the
    smallest id stays (NULL last), then the first in the table.

    Columns: ``row`` (see ``number_rows``), ``doc_id``, ``print`` (LONG),
    ``component_id`` (smallest id of the group), ``kept``.
    """
    rows = number_rows(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "row")
    rows = checkpointed(rows.select("row", "doc_id",
                                    simhash_of("text", shingle_words).alias("print")))
    first = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    prints = checkpointed(rows.groupBy("print").agg(F.min(first).alias("first")))
    groups = connected_components(close_links(prints, radius))
    joined = prints.join(groups, prints["print"] == groups["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    # Stored, as Spark splits a group's rows in a join only if both sides are exchanged for it.
    best = checkpointed(joined.groupBy("component").agg(F.min("first").alias("best")))
    by_print = checkpointed(joined.join(best, "component").select("print", "best"))
    return rows.join(by_print, "print").select(
        "row", "doc_id", "print", F.col("best.doc_id").alias("component_id"),
        (F.col("row") == F.col("best.row")).alias("kept"))
