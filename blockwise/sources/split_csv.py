"""Read quoted CSV whose fields hold line breaks with many tasks per file.

Where a record begins depends on all quotes before it: a line break ends a record only
outside quotes, where the number of quotes so far is even.  The text reader cuts
files into blocks of whole lines, and no task knows how many quotes precede its block.
Each task therefore notes, for both cases, at which line the record of every line
began.  The blocks' quote counts, one row per block, are then added up along the
file, which settles the case of every block.  The lines of a record are joined where
they lie; only the pieces of records that two tasks or batches share are brought together.
Where no field holds a line break, every line is a record, and all of this is left out.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockwise.runtime import written_once

QUOTED = {"sep": ",", "quote": '"', "escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"}
_LINES = "file string, block long, line long, quotes_after int, start_even long, start_odd long, text string"
_PIECES = "file string, start_block long, start_line long, block long, line long, whole boolean, text string"


def _trace_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(file, block, text) in file order to lines with the line at which their record began.

    ``quotes_after`` is 1 if the block has an odd number of quotes up to the end of the line.
    ``start_even`` holds if an even number of quotes precedes the block, ``start_odd``
    otherwise; -1 stands for a record that began before the block.
    """
    here, line, odd, starts = None, 0, 0, [-1, -1]
    for batch in batches:
        places = pa.StructArray.from_arrays(batch.columns[:2], names=["file", "block"])
        ends = [*(np.flatnonzero(pc.not_equal(batch.column(1)[1:], batch.column(1)[:-1]).to_numpy(zero_copy_only=False)
                                 | pc.not_equal(batch.column(0)[1:], batch.column(0)[:-1]).to_numpy(zero_copy_only=False)) + 1), batch.num_rows]
        first = 0
        for end in ends:
            if first == end:
                continue
            part = batch.slice(first, end - first)
            if places[first].as_py() != here:
                here, line, odd, starts = places[first].as_py(), 0, 0, [-1, -1]
            quotes = pc.count_substring(part.column(2), '"').to_numpy(zero_copy_only=False)
            before = np.concatenate([[odd], odd + np.cumsum(quotes)]) % 2
            numbers = np.arange(line, line + part.num_rows)
            found = [np.maximum.accumulate(np.where(before[:-1] == case, numbers, starts[case])) for case in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:2], pa.array(numbers), pa.array(before[1:].astype(np.int32)), *map(pa.array, found), part.column(2)],
                names=[c.split()[0] for c in _LINES.split(", ")],
            )
            line, odd, starts, first = line + part.num_rows, int(before[-1]), [int(f[-1]) for f in found], end


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring lines of one record to one piece; ``whole`` pieces are complete records.

    Lines come as ``_PIECES``, where ``whole`` says that no quote is open after the line.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        start_block, start_line, block, line, closed = (c.to_numpy(zero_copy_only=False) for c in batch.columns[1:6])
        new_file = pc.not_equal(batch.column(0)[1:], batch.column(0)[:-1]).to_numpy(zero_copy_only=False)
        apart = new_file | (np.diff(start_block) != 0) | (np.diff(start_line) != 0) | (np.diff(block) != 0) | (np.diff(line) != 1)
        first = np.concatenate([[0], np.flatnonzero(apart) + 1])
        ends = np.append(first[1:], batch.num_rows)
        whole = (block[first] == start_block[first]) & (line[first] == start_line[first]) & closed[ends - 1]
        lines = pa.ListArray.from_arrays(pa.array(np.append(first, batch.num_rows), pa.int32()), batch.column(6))
        places = batch.select(range(5)).take(pa.array(first))
        yield pa.RecordBatch.from_arrays([*places.columns, pa.array(whole), pc.binary_join(lines, "\n")], names=batch.schema.names)


def csv_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The CSV records under ``path``, most of them ``whole``, the others in pieces, with the line at which each record began."""
    text = spark.read.text(path, lineSep="\n")
    placed = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("text"))
    lines = written_once(placed.mapInArrow(_trace_records, _LINES), "csv-lines")
    if lines.where("quotes_after = 1").isEmpty():
        return lines.select("file", F.col("block").alias("start_block"), F.col("line").alias("start_line"), "block", "line", F.lit(True).alias("whole"), "text")
    # one row per block from here on
    blocks = lines.groupBy("file", "block").agg(
        F.max_by("quotes_after", "line").alias("quotes"), F.max("start_even").alias("last_even"), F.max("start_odd").alias("last_odd")
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    settled = blocks.withColumn("inside", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2).cast("int"))
    last = F.when(F.col("inside") == 1, F.col("last_odd")).otherwise(F.col("last_even"))
    began = F.when(last >= 0, F.struct("block", last.alias("line")))
    settled = settled.select("file", "block", "inside", F.last(began, ignorenulls=True).over(earlier).alias("open"))

    known = lines.join(F.broadcast(settled), ["file", "block"])
    start = F.when(F.col("inside") == 1, F.col("start_odd")).otherwise(F.col("start_even"))
    known = known.withColumn("start", F.when(start >= 0, F.struct("block", start.alias("line"))).otherwise(F.col("open")))
    closed = F.col("quotes_after") == F.col("inside")
    placed = known.select("file", F.col("start.block").alias("start_block"), F.col("start.line").alias("start_line"), "block", "line", closed.alias("whole"), "text")
    return written_once(placed.mapInArrow(_join_lines, _PIECES), "csv-records")


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``file, block, line, record``: the text of every CSV record under ``path`` and where it begins."""
    pieces = csv_pieces(spark, path)
    begin = ["file", F.col("start_block").alias("block"), F.col("start_line").alias("line")]
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "line", "text"))), lambda part: part["text"]), "\n")
    cut = pieces.where("NOT whole").groupBy("file", "start_block", "start_line").agg(joined.alias("record"))
    return pieces.where("whole").select(*begin, F.col("text").alias("record")).union(cut.select(*begin, "record"))


def _fields(record: Column, schema: T.StructType, options: Mapping[str, str]) -> Column:
    return F.from_csv(record, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), dict(options))


def csv_scan_split(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = True) -> DataFrame:
    """Quoted CSV with line breaks in fields, read by as many tasks as its size gives.

    Columns are taken by position; each file's header is left out.  Empty lines between
    records are skipped, and lines may end in ``\\r\\n``.
    """
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    found = csv_records(spark, path)
    if header:
        found = found.where((F.col("block") > 0) | (F.col("line") > 0))
    # a pattern costs about as much as parsing, so only records that end in \r meet it
    record = F.when(F.endswith("record", F.lit("\r")), F.regexp_replace("record", r"\r\z", "")).otherwise(F.col("record"))
    return found.where(~F.col("record").isin("", "\r")).select(_fields(record, fields, QUOTED).alias("row")).select("row.*")
