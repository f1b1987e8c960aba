"""CSV extract ingest: headered files bound to a declared schema by position.

The reader never infers a schema and never binds by header name. Every field is read as
text first and then cast, so that

- an unquoted empty field is NULL while a quoted empty field stays the empty string
  (the NULL marker is a sentinel no real field can hold);
- integers may carry outer spaces, as the source system writes them;
- a record with the wrong number of fields, or a value that does not cast, fails the job
  (FAILFAST parsing and ANSI casts) instead of becoming NULL.

Quoted fields may hold delimiters, doubled quotes and line breaks. A file may be cut anywhere, also
inside a quoted field: whether a piece begins there follows from the number of quotes before it,
odd or even. So files of any size are read by many tasks. That takes one more pass, which counts
quotes; ``multiline=False`` saves it when the extract is known to hold no line breaks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# Marker for NULL that no extract field can contain (it holds NUL characters).
NULL_SENTINEL = "\u0000NULL\u0000"

_NUMERIC = (IntegerType, LongType)


_OPTIONS = {
    "mode": "FAILFAST", "quote": '"', "escape": '"', "nullValue": NULL_SENTINEL, "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def _join_lines(lines: pa.Array, inside: bool) -> tuple[pa.Array | None, pa.Array, pa.Array]:
    """Put lines together to records: those of a record begun earlier, whole records, and an open one.

    ``inside`` tells whether the first line begins within a quoted field.
    """
    odd = pc.bit_wise_and(pc.count_substring(lines, '"'), 1).to_numpy(zero_copy_only=False)
    within = (np.cumsum(odd) + inside) % 2  # after each line
    begins = np.flatnonzero(np.concatenate([[inside], within[:-1]]) == 0)
    first = int(begins[0]) if len(begins) else len(lines)
    last = len(lines) if not len(begins) or not within[-1] else int(begins[-1])
    begins = begins[begins < last]
    lengths = np.diff(np.append(begins, last))
    records = lines.take(pa.array(begins))
    if (lengths > 1).any():
        joined = ["\n".join(lines[a : a + n].to_pylist()) for a, n in zip(begins[lengths > 1].tolist(), lengths[lengths > 1].tolist(), strict=True)]
        records = pc.replace_with_mask(records, pa.array(lengths > 1), pa.array(joined, lines.type))
    return (lines[:first] if inside else None), records, lines[last:]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as a column ``record``, without their headers, read in pieces.

    Where a piece begins inside a quoted field, the lines up to that record's end are joined to the
    pieces before it. Only such pieces are named to the tasks.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
    pieces = pieces.withColumn("inside", F.coalesce(F.sum("quotes").over(before) % 2 == 1, F.lit(False)))
    pieces = pieces.withColumn("cut", F.lead("inside", 1, False).over(Window.partitionBy("file").orderBy("start")))
    cut = {(r.file, r.start): r.inside for r in pieces.where("inside or cut").collect()}

    def run(batches: Iterator[pa.RecordBatch], borders: bool) -> Iterator[pa.RecordBatch]:
        at, held, inside, header = None, None, False, False

        def border(kind: int, part: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in (*at, kind, "\n".join(part.to_pylist()))], names=["file", "start", "kind", "record"])

        for batch in batches:
            files, starts = batch.column("file"), batch.column("start")
            row = 0
            while row < len(batch):
                here = (files[row].as_py(), starts[row].as_py())
                same = pc.and_(pc.equal(files[row:], here[0]), pc.equal(starts[row:], here[1]))
                n = pc.index(same, False).as_py()
                n = len(batch) - row if n < 0 else n
                if here != at:
                    if borders and held is not None and len(held):
                        yield border(0 if inside else 1, held)
                    at, held, inside, header = here, None, cut.get(here, False), here[1] == 0
                row += n
                if borders and here not in cut:
                    continue
                part = batch.column("value")[row - n : row]
                part = part if held is None or not len(held) else pa.concat_arrays([held, part])
                end, records, held = _join_lines(part, inside)
                if inside and len(end) == len(part):
                    held = part  # the field goes on
                    continue
                if borders and inside:
                    yield border(0, end)
                inside = False
                if header and len(records):
                    records, header = records[1:], False
                if not borders and len(records):
                    nothing = pa.nulls(len(records))
                    yield pa.RecordBatch.from_arrays([nothing.cast(pa.string()), nothing.cast(pa.int64()), nothing.cast(pa.int64()), records], names=["file", "start", "kind", "record"])
        if borders and held is not None and len(held):
            yield border(0 if inside else 1, held)

    schema = "file string, start long, kind long, record string"
    records = lines.mapInArrow(lambda batches: run(batches, False), schema).select("record")
    if cut:
        # Each record over a border: what began in one piece (kind 1) and its lines in the next ones.
        parts = lines.mapInArrow(lambda batches: run(batches, True), schema)
        number = F.sum("kind").over(Window.partitionBy("file").orderBy("start", "kind"))
        parts = parts.withColumn("number", number).groupBy("file", "number").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "record"))).alias("parts"))
        records = records.unionByName(parts.select(F.array_join("parts.record", "\n").alias("record")))
    whole = F.when(F.col("record").endswith("\r"), F.expr("left(record, length(record) - 1)")).otherwise(F.col("record"))
    return records.select(whole.alias("record")).where("record != ''")


def read_extract(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = True
) -> DataFrame:
    """Read a headered CSV file (or folder of part files) into ``schema``, binding by position."""
    text_schema = StructType([StructField(f"_c{i}", StringType(), True) for i in range(len(schema.fields))])
    if multiline:
        fields = F.from_csv("record", text_schema.toDDL(), {**_OPTIONS, "multiLine": "true"})
        raw = read_records(spark, path).select(fields.alias("row")).select("row.*")
    else:
        raw = spark.read.schema(text_schema).options(**_OPTIONS, header=True, enforceSchema=True, encoding="UTF-8").csv(path)
    typed = []
    for i, field in enumerate(schema.fields):
        text = F.col(f"_c{i}")
        if isinstance(field.dataType, StringType):
            typed.append(text.alias(field.name))
        elif isinstance(field.dataType, _NUMERIC):
            typed.append(F.trim(text).cast(field.dataType).alias(field.name))
        else:
            typed.append(text.cast(field.dataType).alias(field.name))
    return raw.select(typed)


def stamp_load(df: DataFrame, load_ts) -> DataFrame:
    """Add ``_bronze_loaded_at``: the load time of the run on every row."""
    return df.withColumn("_bronze_loaded_at", load_ts)
