"""Reading point-of-sale CSV exports into the raw line layout.

Exports are Latin-1 CSV files with a header row whose spelling (case, blanks,
underscores) and column order vary from file to file. Values are read as text,
exactly as written; quoted ones may hold commas, quotes and line breaks.

A line break inside quotes looks like the end of a record, so where records end
depends on all quotes before. Each task still reads a range of a file: it
counts the quotes and record ends of its range for both cases, outside and
inside quotes at its start. Adding up the ranges of a file, one row each, tells
which case holds and how many records came before. So one large file is read
by as many tasks as many small ones, and records are numbered without a sort of
the file.

Files follow the usual rules: a value with a quote, comma or line break is
quoted, and quotes in it are doubled. Lines end with a line feed, with or
without a carriage return before it. The encoding is one in which these
characters are single bytes, such as ISO-8859-1 or UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.star import broadcast_if_small
from tillroll.session import materialize
from tillroll.sources.tables import EXPORT_COLUMNS

#: Files up to which their headers are broadcast.
BROADCAST_FILES = 100_000
#: Texts that spreadsheets and data tools write for a missing value.
NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _header_key(name: Column) -> Column:
    """Header spelling without case, blanks and underscores: ' Invoice No', 'invoice_no' and 'InvoiceNo' match."""
    return F.regexp_replace(F.lower(name), r"[\s_\uFEFF]", "")


_COUNTS = ("at", "quotes", "ends0", "ends1")


def _running_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of a task with the lines, quotes and record ends so far in their range of a file.

    ``own`` is the number of quotes in a line. ``ends0`` and ``ends1`` count the ends for a range that starts
    outside and inside quotes. A task reads the lines of a range one after the other.
    """
    last, carried = None, np.zeros(4, dtype=np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        own, blank = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("own", "blank"))
        files, starts = batch.column("file_path").dictionary_encode(), batch.column("range").to_numpy()
        codes = files.indices.to_numpy()
        firsts = np.flatnonzero((np.diff(codes) != 0) | (np.diff(starts) != 0)) + 1
        counts = np.empty((batch.num_rows, 4), dtype=np.int64)
        for start, stop in zip([0, *firsts], [*firsts, batch.num_rows], strict=True):
            here = files.dictionary[int(codes[start])].as_py(), int(starts[start])
            if here != last:
                last, carried = here, np.zeros(4, dtype=np.int64)
            at, quotes = carried[0] + np.arange(1, stop - start + 1), carried[1] + np.cumsum(own[start:stop])
            # a line ends a record if it leaves no quote open; an empty line between records is none
            ends = [carried[2 + inside] + np.cumsum(((quotes + inside) % 2 == 0) & ~blank[start:stop]) for inside in (0, 1)]
            counts[start:stop] = np.column_stack([at, quotes, *ends])
            carried = counts[stop - 1].copy()
        columns = [*batch.columns, *(pa.array(counts[:, i]) for i in range(4))]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *_COUNTS])


def _record_texts(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """(file columns, record, text) of every record, counted from 1 with the header."""
    quotes_in = lambda line: F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.decode(F.col("value").cast("binary"), encoding).alias("line"),
        F.col("_metadata.file_name").alias("batch_file"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
        F.col("_metadata.file_block_start").alias("range"),
    ).select("*", quotes_in(F.col("line")).alias("own"), F.col("line").isin("", "\r").alias("blank"))
    # the lines are written where they are read, and never moved to be counted
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in lines.schema), *(f"{name} long" for name in _COUNTS)])
    placed = materialize(lines.mapInArrow(_running_counts, schema), "csv-lines", compression="zstd")

    ranges = placed.groupBy("file_path", "range").agg(*(F.max(c).alias(f"all_{c}") for c in ("quotes", "ends0", "ends1")))
    earlier = Window.partitionBy("file_path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("all_quotes").over(earlier), F.lit(0)) % 2
    ranges = ranges.withColumn("inside", inside).withColumn("all_ends", F.when(F.col("inside") == 0, F.col("all_ends0")).otherwise(F.col("all_ends1")))
    before = F.coalesce(F.sum("all_ends").over(earlier), F.lit(0)).alias("before")
    ranges = materialize(ranges.select("file_path", "range", "inside", before), "csv-ranges")

    ended = F.when(F.col("inside") == 0, F.col("ends0")).otherwise(F.col("ends1")) + F.col("before")
    closed = (F.col("quotes") + F.col("inside")) % 2 == 0
    known = placed.join(broadcast_if_small(ranges, BROADCAST_FILES), on=["file_path", "range"]).withColumns(
        {"closed": closed, "whole": closed & (F.col("own") % 2 == 0), "ended": ended}
    )
    file = ["file_path", "batch_file", "loaded_at"]
    text = F.regexp_replace("line", r"\r\z", "")
    single = known.where(F.col("whole") & ~F.col("blank")).select(*file, F.col("ended").alias("record"), text.alias("text"))
    # only the lines of records with line breaks are brought together
    part = F.struct("range", "at", "line")
    parts = known.where(~F.col("whole")).withColumn("record", F.when(F.col("closed"), F.col("ended")).otherwise(F.col("ended") + 1))
    joined = parts.groupBy(*file, "record").agg(F.array_join(F.transform(F.array_sort(F.collect_list(part)), lambda p: p["line"]), "\n").alias("line"))
    return single.unionByName(joined.select(*file, "record", text.alias("text")))


def read_csv_records(
    spark: SparkSession, path: str, encoding: str = "ISO-8859-1", null_tokens: tuple[str, ...] = ()
) -> DataFrame:
    """One row per record of the CSV files under ``path``.

    Columns: ``batch_file`` (file name), ``record_no`` (position in the file, from 1, without
    the header), the eight export columns as text, found by each file's own header,
    ``file_path`` and ``loaded_at`` (file modification time). Empty fields, values equal to one
    of ``null_tokens`` and columns that a file lacks are NULL. A missing path is an error.
    """
    records = _record_texts(spark, path, encoding)
    first = materialize(records.where(F.col("record") == 1), "csv-headers")
    # more names than commas in the longest header are in no file; further values of a record have no name
    width = (first.agg(F.max(F.length("text") - F.length(F.replace("text", F.lit(","), F.lit(""))))).first()[0] or 0) + 1
    fields = ", ".join(f"c{i} string" for i in range(width))
    options = {"escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1", "maxColumns": str(max(20_480, 2 * width))}
    parsed = lambda df: df.withColumn("row", F.from_csv("text", fields, options)).withColumn(
        "fields", F.array(*(F.col(f"row.c{i}") for i in range(width)))
    )
    headers = parsed(first).select("file_path", F.col("fields").alias("header"))
    spelled = F.transform("header", _header_key)
    places = headers.select(
        "file_path", *(F.array_position(spelled, c.lower()).cast("int").alias(f"at_{c}") for c in EXPORT_COLUMNS)
    )

    def value(name: str) -> Column:
        text = F.get("fields", F.col(f"at_{name}") - 1)
        return F.when(~text.isin("", *null_tokens), text).alias(name)

    return (
        parsed(records.where(F.col("record") > 1))
        .join(broadcast_if_small(places, BROADCAST_FILES), on="file_path")
        .select("batch_file", (F.col("record") - 1).alias("record_no"), *map(value, EXPORT_COLUMNS), "file_path", "loaded_at")
    )


def read_export_csv(
    spark: SparkSession, path: str, encoding: str = "ISO-8859-1", null_tokens: tuple[str, ...] = ()
) -> DataFrame:
    """Raw export lines from CSV files under ``path``, in the raw line layout.

    The records of :func:`read_csv_records` with a ``file_line`` that counts through all files in
    order of their paths.
    """
    records = read_csv_records(spark, path, encoding, null_tokens)
    sizes = records.groupBy("file_path").agg(F.count(F.lit(1)).alias("records"))
    # one row for each file
    earlier = Window.orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file_path", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("start"))
    return records.join(broadcast_if_small(starts, BROADCAST_FILES), on="file_path").select(
        (F.col("start") + F.col("record_no")).alias("file_line"), *EXPORT_COLUMNS, "batch_file", "loaded_at"
    )
