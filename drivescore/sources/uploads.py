"""Parse raw CSV upload files, stored one row per text line, into typed fixes.

Each ``upload_file`` is one CSV whose line 1 is its header.  Lines are
cleaned (trailing carriage return dropped, white space around fields
trimmed) and classified:

* ``blank``   an empty line;
* ``header``  line 1, or a later line equal to it (concatenated uploads);
* ``good``    as many fields as the header, every field a missing token or a
              value of its column's type, TERMINALNO and TIME present;
* anything else is quarantined with a reason.

Fields bind to columns by header name (``by_name=True``) or by position in
the canonical column order.  Everything is column expressions over arrays;
the per-file header table joins back to the lines on the file path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from drivescore.schema import FIX_COLUMNS, FIX_TYPES, MISSING_TOKENS, TRAIN, TEST, UPLOAD_SEQ
from drivescore.sources.fixes import ROW_BITS

_INT_RE = r"^[+-]?[0-9]+$"
_NUM_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_KEYS = ("TERMINALNO", "TIME")


def clean_fields(line: Column) -> Column:
    """Split a line on commas, dropping a trailing CR and trimming each field."""
    text = F.regexp_replace(line, "\r$", "")
    return F.transform(F.split(text, ",", -1), lambda x: F.btrim(x, F.lit(" \t")))


def _missing(tok: Column) -> Column:
    return tok.isNull() | tok.isin(MISSING_TOKENS)


def _parses(c: str, tok: Column) -> Column:
    t = FIX_TYPES[c].simpleString()
    if t in ("bigint", "int"):
        return tok.rlike(_INT_RE) & tok.try_cast(t).isNotNull()
    return tok.rlike(_NUM_RE) & tok.try_cast("double").isNotNull()


def file_headers(lines: DataFrame) -> DataFrame:
    """(upload_file, _header): the cleaned fields of each file's line 1."""
    return (lines.filter(F.col("line_no") == 1)
            .select("upload_file", clean_fields(F.col("line")).alias("_header")))


def classify(lines: DataFrame, by_name: bool = True,
             headers: DataFrame | None = None) -> DataFrame:
    """Add ``kind`` (blank, header, good, bad), ``reason`` and the ten typed columns.

    Columns of ``lines``: upload_file, line_no, line.  ``headers`` defaults to
    the line-1 rows of ``lines``.  Each stage is its own projection so that a
    field is split, looked up and checked once.
    """
    headers = file_headers(lines) if headers is None else headers
    df = lines.join(headers, "upload_file", "left").select(
        "upload_file", "line_no", "line", "_header",
        clean_fields(F.col("line")).alias("_fields"),
        (F.btrim(F.regexp_replace(F.col("line"), "\r$", ""), F.lit(" \t")) == "").alias("_blank"))
    header, flds = F.col("_header"), F.col("_fields")

    def position(i: int, c: str) -> Column:
        if by_name:
            return F.array_position(header, F.lit(c)).cast("int")
        return F.when(F.size(header) > i, F.lit(i + 1)).otherwise(F.lit(0))

    df = df.select("*", *[F.when(position(i, c) > 0, F.try_element_at(flds, position(i, c)))
                          .alias("_t_" + c) for i, c in enumerate(FIX_COLUMNS)])
    df = df.select("*", *[_missing(F.col("_t_" + c)).alias("_m_" + c) for c in FIX_COLUMNS])
    ok = [F.col("_m_" + c) | _parses(c, F.col("_t_" + c)) for c in FIX_COLUMNS]
    all_ok = ok[0]
    for ch in ok[1:]:
        all_ok = all_ok & ch
    keys_ok = ~F.col("_m_TERMINALNO") & ~F.col("_m_TIME")
    df = df.select("*", (F.size(flds) == F.size(header)).alias("_count_ok"),
                   all_ok.alias("_values_ok"), keys_ok.alias("_keys_ok"),
                   ((F.col("line_no") == 1) | (flds == header)).alias("_is_header"))
    kind = (F.when(F.col("_blank"), F.lit("blank"))
            .when(F.col("_is_header"), F.lit("header"))
            .when(F.col("_count_ok") & F.col("_values_ok") & F.col("_keys_ok"), F.lit("good"))
            .otherwise(F.lit("bad")))
    df = df.withColumn("kind", kind)
    reason = (F.when(F.col("kind") != "bad", F.lit(None))
              .when(header.isNull(), F.lit("no_header"))
              .when(~F.col("_count_ok"), F.lit("field_count"))
              .when(~F.col("_keys_ok"), F.lit("missing_key"))
              .otherwise(F.lit("bad_value")))
    split = F.when(F.col("upload_file").startswith("train/"), F.lit(TRAIN)).otherwise(F.lit(TEST))
    values = [F.when(F.col("_m_" + c), F.lit(None))
              .otherwise(F.col("_t_" + c).try_cast(FIX_TYPES[c].simpleString()))
              .cast(FIX_TYPES[c]).alias(c) for c in FIX_COLUMNS]
    return df.select("upload_file", "line_no", "line", "_header", "kind",
                     reason.alias("reason"), split.alias("split"), *values)


def good_rows(classified: DataFrame) -> DataFrame:
    """Typed fixes of the good lines: upload_file, line_no, split, ten columns."""
    y = F.when(F.col("split") == TRAIN, F.col("Y")).otherwise(F.lit(None).cast("double"))
    return (classified.filter(F.col("kind") == "good")
            .select("upload_file", "line_no", "split",
                    *[F.col(c) for c in FIX_COLUMNS[:-1]], y.alias("Y")))


def quarantine(classified: DataFrame) -> DataFrame:
    """Bad lines with their text and reason."""
    return (classified.filter(F.col("kind") == "bad")
            .select("upload_file", "line_no", F.col("line").alias("text"), "reason"))


def read_upload_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("upload_file", "line_no", "line")


def parse_uploads(lines: DataFrame, by_name: bool = True) -> tuple[DataFrame, DataFrame]:
    """(good typed rows, quarantined lines) of the upload lines."""
    c = classify(lines, by_name)
    return good_rows(c), quarantine(c)


def write_outcomes(classified: DataFrame, path: str) -> DataFrame:
    """Good and bad lines stored under ``path``, a folder for each kind, and read back.

    Only bad lines keep their text.  A rerun replaces both kinds together.
    """
    text = F.when(F.col("kind") == "bad", F.col("line")).alias("line")
    kept = (classified.filter(F.col("kind").isin("good", "bad"))
            .select("upload_file", "line_no", text, "reason", "split", *FIX_COLUMNS, "kind"))
    kept.write.mode("overwrite").partitionBy("kind").parquet(path)
    return classified.sparkSession.read.schema(kept.schema).parquet(path)


def upload_file_audit(lines: DataFrame) -> DataFrame:
    """Per file: lines, header size, whether its columns are reordered, line outcomes."""
    c = classify(lines, by_name=True)
    canon = F.array(*[F.lit(x) for x in FIX_COLUMNS])
    hdr = F.first("_header", ignorenulls=True)
    per = c.groupBy("upload_file").agg(
        F.count(F.lit(1)).alias("lines"), hdr.alias("_h"),
        F.count_if(F.col("kind") == "good").alias("good"),
        F.count_if(F.col("kind") == "bad").alias("quarantined"),
        F.count_if(F.col("kind") == "blank").alias("blank"),
        F.count_if((F.col("kind") == "header") & (F.col("line_no") > 1)).alias("repeated_headers"))
    size = F.size("_h")
    return per.select(
        "upload_file", "lines", size.cast("int").alias("header_fields"),
        (F.col("_h") != F.slice(canon, 1, size)).alias("reordered"),
        "good", "quarantined", "blank", "repeated_headers")
