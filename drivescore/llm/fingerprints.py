"""Document fingerprints that keep a fixed fraction of all shingle hashes.

A sketch keeps every hash below a threshold, so its size follows the text.
Because the threshold is the same for all texts, sketches of very unequal
documents can be compared and merged: the sketch of two texts together is the
union of theirs, and the share of a sketch found in another estimates how much
of one text the other contains.  The 64 smallest hashes are always kept as
well, so that short texts are compared by all their shingles; unions keep this
property.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from drivescore.llm.text import hash_words, shingle_hashes, words

SHINGLE_WORDS = 5
# One in this many hashes is kept.
SCALE = 8
# So many of the smallest hashes are kept at least.
LEAST = 64
_HEX = 8


def sketch(text: str | None, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE) -> str:
    """The kept hashes in ascending order, eight hex digits each.

    A text of fewer words is one shingle; a text without words, or NULL, has
    the empty fingerprint.
    """
    hashes = hash_words(words(text))
    if not len(hashes):
        return ""
    # The upper half of a 64-bit hash still orders and separates the shingles of a text.
    found = np.unique(shingle_hashes(hashes, min(shingle_words, len(hashes))) >> np.uint64(32))
    kept = found[:max(LEAST, int(np.searchsorted(found, (1 << 32) // scale)))]
    return kept.astype(">u4").tobytes().hex()


def sketch_of(text: str | Column, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE) -> Column:
    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([sketch(t, shingle_words, scale) for t in texts], dtype=object)

    return fingerprint(text)


def _known_below(hashes: np.ndarray, scale: int) -> int:
    """The bound below which a fingerprint has all hashes of its text."""
    if len(hashes) < LEAST:
        return 1 << 32
    return max((1 << 32) // scale, int(hashes[-1]) + 1)


def _compare(a: str | None, b: str | None, scale: int, of_first: bool) -> float | None:
    if a is None or b is None:
        return None
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(s), ">u4") for s in (a, b))
    bound = min(_known_below(x, scale), _known_below(y, scale))
    x, y = x[x < bound], y[y < bound]
    both = len(np.intersect1d(x, y, assume_unique=True))
    whole = len(x) if of_first else len(x) + len(y) - both
    if not whole:
        return None if a else 0.0
    return both / whole


def resemblance(a: str | Column, b: str | Column, scale: int = SCALE) -> Column:
    """Estimated share of two texts' shingles that both contain, 0 to 1; equal fingerprints: 1."""
    return _estimate(a, b, scale, of_first=False)


def containment(a: str | Column, b: str | Column, scale: int = SCALE) -> Column:
    """Estimated share of the first text's shingles that the second contains, 0 to 1.

    NULL if the first is so short that it has no hash to look for in a long second text.
    """
    return _estimate(a, b, scale, of_first=True)


def _estimate(a: str | Column, b: str | Column, scale: int, of_first: bool) -> Column:
    @F.pandas_udf("double")
    def estimate(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_compare(x, y, scale, of_first) for x, y in zip(a, b, strict=True)],
                         dtype="float64")

    return estimate(a, b)


def merge(fingerprints: str | Column, scale: int = SCALE) -> Column:
    """The fingerprint of several texts together, from an array of fingerprints."""
    digits = F.flatten(F.transform(fingerprints, lambda f: F.regexp_extract_all(
        f, F.lit(f".{{{_HEX}}}"), F.lit(0))))
    found = F.array_sort(F.array_distinct(digits))
    limit = f"{(1 << 32) // scale:08x}"
    return F.array_join(F.filter(found, lambda h, i: (h < limit) | (i < LEAST)), "")
