"""What the text operators share: words, word hashes and row numbers."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than space and the controls 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD = re.compile(WORD_PATTERN)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPLITS = "spark.sql.files.minPartitionNum"


class NothingLabelled(ValueError):
    """No row has both a text and a label, so there is nothing to learn from."""


def words(text: str | None) -> list[str]:
    return _WORD.findall(text) if text else []


def word_count(text: str | Column) -> Column:
    """Number of words as LONG; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def hash_words(tokens: Sequence[str | bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of a multiplicative hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words; none if there are fewer words."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    n = len(hashes) - size + 1
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * _MULTIPLIER + hashes[i:i + n]
    return mix(out)


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """Add a unique LONG per row, by its place in the scan.

    Ids in the data may be NULL or repeated; this number is not.  It is the
    same each time a stored table is read, so ``df`` has to be a stored table
    where two plans must agree on the number.

    The place depends on how files are split into tasks, which Spark decides
    by the cores it has when a scan starts.  The session's setting for this is
    fixed here, unless it is set already, so that the numbers stay the same
    when executors are lost or join.
    """
    spark = df.sparkSession
    if not spark.conf.get(_SPLITS, None):
        spark.conf.set(_SPLITS, spark.sparkContext.defaultParallelism)
    return df.withColumn(name, F.monotonically_increasing_id())
