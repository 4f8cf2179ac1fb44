"""Language identification with n-gram filters that hold one bit per language.

A Bloom filter answers whether an n-gram belongs to a set.  Here every slot of
the filter is a bit mask with one bit for each language, so a single lookup
returns all languages that contain the n-gram.  A text's n-grams are looked up
at once, the hits are counted per language, the hits expected from false
positives are taken off, and the language with most hits left is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivescore.llm.text import NothingLabelled, mix

UNDETERMINED = "und"

# Documents per language that the filters learn from, chosen by hash.
TRAINING_DOCUMENTS = 3000
# An n-gram belongs to each language that uses it at least this often,
# relative to the language that uses it most.
MEMBER_SHARE = 0.25
MIN_OCCURRENCES = 3
SLOTS_PER_GRAM = 16
LOOKUPS = 3

_GRAM = 4
_OTHER = regex.compile(r"\P{L}+")


def grams(text: str | None) -> np.ndarray:
    """Hashes of the text's letter n-grams; words are lower-cased and padded by a space."""
    letters = _OTHER.sub(" ", text.lower()).strip() if text else ""
    if not letters:
        return np.empty(0, np.uint64)
    codes = np.frombuffer(f"  {letters}  ".encode("utf-32-le", "surrogatepass"),
                          np.uint32).astype(np.uint64)
    n = len(codes) - _GRAM + 1
    out = np.zeros(n, np.uint64)
    for i in range(_GRAM):
        out = out * np.uint64(0x100000001B3) + codes[i:i + n]
    return mix(out)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: ``masks[slot, word]`` has 64 languages per word."""

    languages: list[str]
    masks: np.ndarray
    false_rate: np.ndarray

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """For each language, how many of ``hashes`` its filter contains."""
        found = self.masks[_slot(hashes, 0, len(self.masks))]
        for k in range(1, LOOKUPS):
            found &= self.masks[_slot(hashes, k, len(self.masks))]
        return np.array([np.count_nonzero(found[:, i >> 6] >> np.uint64(i & 63) & np.uint64(1))
                         for i in range(len(self.languages))], float)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the share of the text's n-grams that it explains.

        A text that is NULL or has no letter is ``und`` with score 0.  Ties go
        to the language with more training documents.
        """
        hashes = grams(text)
        if not len(hashes):
            return UNDETERMINED, 0.0
        n = len(hashes)
        true_hits = (self.hits(hashes) - self.false_rate * n) / (1 - self.false_rate)
        best = int(np.argmax(true_hits))
        return self.languages[best], float(np.clip(true_hits[best] / n, 0, 1))


def _slot(hashes: np.ndarray, k: int, slots: int) -> np.ndarray:
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return (hashes + np.uint64(k) * step) & np.uint64(slots - 1)


def build_filters(languages: list[str], counts: pd.DataFrame) -> LanguageFilters:
    """Filters from rows of (language index, gram, n, share of the language's grams)."""
    kept = counts[(counts["n"] >= MIN_OCCURRENCES)
                  & (counts["share"] >= MEMBER_SHARE * counts["top_share"])]
    slots = 1 << int(np.ceil(np.log2(SLOTS_PER_GRAM * max(kept["gram"].nunique(), 64))))
    masks = np.zeros((slots, (len(languages) + 63) // 64), np.uint64)
    full = np.zeros(len(languages))
    for i in range(len(languages)):
        hashes = kept.loc[kept["language"] == i, "gram"].to_numpy(np.int64).view(np.uint64)
        taken = np.unique(np.concatenate([_slot(hashes, k, slots) for k in range(LOOKUPS)]))
        masks[taken, i >> 6] |= np.uint64(1) << np.uint64(i & 63)
        full[i] = len(taken) / slots
    return LanguageFilters(languages, masks, full ** LOOKUPS)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang",
          documents: int = TRAINING_DOCUMENTS) -> LanguageFilters:
    """Learn filters from the rows of ``labelled`` whose language is known.

    At most about ``documents`` rows per language are read, chosen by a hash of
    the text; this bounds the filters' size.  Rows without a language are
    skipped.  Without any labelled row, nothing can be learned and a
    ``NothingLabelled`` error says so.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    # One row per language.
    sizes = sorted(((r["lang"], r["count"]) for r in rows.groupBy("lang").count().collect()),
                   key=lambda x: (-x[1], x[0]))
    if not sizes:
        raise NothingLabelled("no row has both a text and a language")
    languages = [name for name, _ in sizes]
    keep = F.lit(False)
    number = F.lit(None).cast("int")
    for i, (name, n) in enumerate(sizes):
        keep = F.when(F.col("lang") == name,
                      F.pmod(F.xxhash64("text"), F.lit(1_000_000))
                      < int(1_000_000 * min(1.0, documents / n))).otherwise(keep)
        number = F.when(F.col("lang") == name, F.lit(i)).otherwise(number)

    def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("language")["text"]:
                found, n = np.unique(np.concatenate([grams(t) for t in texts]),
                                     return_counts=True)
                yield pd.DataFrame({"language": language, "gram": found.view(np.int64), "n": n})

    counted = (rows.filter(keep).select(number.alias("language"), "text")
               .mapInPandas(count_grams, "language int, gram long, n long")
               .groupBy("language", "gram").agg(F.sum("n").alias("n"))
               .filter(F.col("n") >= MIN_OCCURRENCES).toPandas())
    counted["share"] = counted["n"] / counted.groupby("language")["n"].transform("sum")
    counted["top_share"] = counted.groupby("gram")["share"].transform("max")
    return build_filters(languages, counted)


def language_of(filters: LanguageFilters, text: str | Column) -> Column:
    """STRUCT<lang_pred STRING, score DOUBLE> for a text column."""
    shared = [filters]

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared[0].predict(t) for t in texts],
                            columns=["lang_pred", "score"])

    return predict(text)
