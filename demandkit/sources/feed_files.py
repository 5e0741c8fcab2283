"""Folders of delimited feed files: read by header name, write, load incrementally.

Feed providers deliver one CSV file per period, and the columns and their order
may differ from file to file. Spark's CSV reader binds columns by position, so
every file is read as plain text columns, as many as the widest header has. The
first line of each file is its header, and the file's rows are re-projected by
the names there: columns that were not declared are left out, columns that a
file lacks become null, and no row is lost. Header lines repeated inside a file
(for example after appends) are dropped. A file whose first line holds none of
the declared names has no header and stops the load, unless a report is asked for.

Values may hold line breaks, quotes and backslashes. Since a line break alone then
doesn't end a row, files that hold such values are read by one task each. A first look
at the lines tells whether any do; if not, large files are split over tasks. A stream,
whose files may come later, can't tell: pass ``multi_line=False`` to have them split.

``load_feed_folder`` turns a folder into a table with Structured Streaming's
file source and ``availableNow``: the checkpoint records which files were
loaded, so a rerun or a restart after a stop loads each file exactly once.
"""

from __future__ import annotations

from fnmatch import fnmatch
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import lookup_join
from ..session import materialize

#: Text written for a null value; an empty string is written quoted.
NULL_TEXT = ""
#: What the reader returns for a quoted empty text, told apart from a missing
#: value (an unquoted empty field) and turned back into ''.
EMPTY_MARK = "\u0000"


#: A quote inside a value is doubled, and a backslash is an ordinary character.
_TEXT_AS_IT_IS = {"header": "false", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                  "emptyValue": EMPTY_MARK, "quote": '"', "escape": '"'}


def _raw_schema(width: int) -> T.StructType:
    return T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(width)])


def _cells(raw: DataFrame) -> list[str]:
    return [c for c in raw.columns if c.startswith("_c")]


def file_headers(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per file: ``_file``, its first line as lower-case names, and ``_named``
    (the line holds at least one declared name).

    Only the part of a file that starts at byte 0 is looked at, and one task
    reads it in order, so ``first`` is the file's first line.
    """
    line = F.array(*[F.lower(F.trim(F.col(c))) for c in _cells(raw)])
    headers = raw.where("_start = 0").groupBy("_file").agg(F.first(line).alias("_header"))
    names = F.array(*[F.lit(f.name.lower()) for f in schema.fields])
    return headers.withColumn("_named", F.coalesce(F.arrays_overlap("_header", names), F.lit(False)))


def _is_header(raw: DataFrame):
    """Whether a line repeats its file's header; the first cell tells for nearly all lines."""
    cells = _cells(raw)
    return (F.lower(F.trim(cells[0])).eqNullSafe(F.get("_header", 0))
            & F.array(*[F.lower(F.trim(F.col(c))) for c in cells]).eqNullSafe(F.col("_header")))


def _place(raw: DataFrame, headers: DataFrame, schema: T.StructType) -> DataFrame:
    # where each declared column stands is found once for each file, not for each row
    at = F.array(*[(F.array_position("_header", f.name.lower()) - 1).cast("int") for f in schema.fields])
    placed = lookup_join(raw, headers.where("_named").select("_file", "_header", at.alias("_at")), "_file", "inner")
    placed = placed.where(~_is_header(raw)).select("_file", "_at", F.array(*_cells(raw)).alias("_line"))
    out = []
    for i, f in enumerate(schema.fields):
        text = F.get("_line", F.get("_at", i))
        text = F.when(text == EMPTY_MARK, F.lit("")).otherwise(text)
        out.append((text if isinstance(f.dataType, T.StringType) else text.try_cast(f.dataType)).alias(f.name))
    return placed.select(*out, "_file")


def align_by_header(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Re-project raw text columns ``_c0..`` of many files onto ``schema`` by name.

    ``raw`` holds every line of every file, the file name in ``_file`` and the
    position of the line's file part in ``_start``. Raises ValueError if a file
    has no header.
    """
    headers = materialize(file_headers(raw, schema))
    unnamed = [r["_file"] for r in headers.where("NOT _named").select("_file").limit(10).collect()]
    if unnamed:
        raise ValueError(f"no header line in {', '.join(sorted(unnamed))}")
    return _place(raw, headers, schema)


#: A quoted value of a line, with its quotes; quotes inside it are doubled.
_QUOTED = r'(?<=^|,)"[^"]*+(?:""[^"]*+)*+"(?=,|\r?\z)'


def file_layout(spark: SparkSession, folder: str, glob: str = "*.csv") -> tuple[int, dict[str, str], bool]:
    """(columns of the widest first line, reader options for how the folder's files end their lines, whether each line is a row).

    Header names hold no line break. Where files of a folder end their lines differently,
    each file's way is found by the reader, and a line break inside a value is read as a
    plain line feed if the file's lines end with a carriage return too.

    Each line is a row if no quote is left open at its end. Lines of mere white space and
    files with differing line ends don't count as such, since readers of single lines
    treat them differently.
    """
    value = F.col("value")
    odd = ((value.contains('"') & F.regexp_replace(value, _QUOTED, "").contains('"')) | value.contains("\0")
           | ((value != "") & (value != "\r") & (F.trim(value) == "")))
    first = (spark.read.option("pathGlobFilter", glob).option("lineSep", "\n").text(folder)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
             .groupBy("file").agg(F.first(F.when(F.col("start") == 0, value), ignorenulls=True).alias("line"), F.bool_or(odd).alias("odd"),
                                  F.bool_and(value.endswith("\r")).alias("all"), F.bool_or(value.contains("\r")).alias("any")))
    returns = F.col("line").endswith("\r")
    width, some, every, odd, clean = first.agg(
        F.max(F.size(F.split("line", ","))), F.bool_or(returns), F.bool_and(returns), F.bool_or("odd"),
        F.bool_and(F.col("all") | ~F.col("any"))).first()
    return width or 1, {} if some != every else {"lineSep": "\r\n" if every else "\n"}, bool(some == every and clean and not odd)


def read_raw_lines(spark: SparkSession, folder: str, glob: str = "*.csv",
                   exclude: tuple[str, ...] = (), multi_line: bool = True) -> DataFrame:
    """Every row of every matching file as text columns, with the file name."""
    width, line_ends, single = file_layout(spark, folder, glob)
    raw = (spark.read.schema(_raw_schema(width))
           .options(**_TEXT_AS_IT_IS, **line_ends, multiLine=multi_line and not single).option("pathGlobFilter", glob).option("mode", "PERMISSIVE")
           .csv(folder)
           .withColumns({"_file": F.col("_metadata.file_name"), "_start": F.col("_metadata.file_block_start")}))
    if exclude:
        raw = raw.where(~F.col("_file").isin(list(exclude)))
    return raw


def read_feed_folder(spark: SparkSession, folder: str, schema: T.StructType,
                     glob: str = "*.csv", exclude: tuple[str, ...] = (),
                     file_col: str | None = None, multi_line: bool = True) -> DataFrame:
    """Read all files of a folder, matching columns by header name.

    ``exclude`` names files to skip. ``file_col`` keeps each row's file name.
    """
    raw = read_raw_lines(spark, folder, glob, exclude, multi_line)
    out = align_by_header(raw, schema)
    return out.withColumnRenamed("_file", file_col) if file_col else out.drop("_file")


def read_feed_folder_report(spark: SparkSession, folder: str, schema: T.StructType,
                            glob: str = "*.csv", exclude: tuple[str, ...] = (),
                            file_col: str = "source_file", multi_line: bool = True) -> tuple[DataFrame, DataFrame]:
    """(rows, report): rows of every readable file, and one report row per file.

    A file without a header line cannot be aligned and contributes no rows; the
    report names it (``has_header`` false) with the ``reason`` instead of failing the
    whole read, and likewise a file without any line. ``lines`` counts a file's lines
    other than headers and ``rows_loaded`` those that were aligned.
    """
    raw = read_raw_lines(spark, folder, glob, exclude, multi_line)
    headers = materialize(file_headers(raw, schema))
    rows = _place(raw, headers, schema)
    counts = (lookup_join(raw, headers, "_file", "left").groupBy("_file", F.coalesce("_named", F.lit(False)).alias("_named"))
              .agg(F.count(F.lit(1)).alias("_all"), F.count_if(~_is_header(raw)).alias("_rows")))
    # scans pass over empty files, so their names come from the folder's listing
    names = {unquote(path.rsplit("/", 1)[1]) for path in raw.inputFiles()} - set(exclude)
    listed = spark.createDataFrame([(n,) for n in names if fnmatch(n, glob)], "_file string")
    found = counts.join(listed, "_file", "full")
    named = F.coalesce("_named", F.lit(False))
    n = F.when(named, F.col("_rows")).otherwise(0)
    report = found.select(
        F.col("_file").alias(file_col), F.when(named, n).otherwise(F.coalesce("_all", F.lit(0))).alias("lines"),
        n.alias("rows_loaded"), named.alias("has_header"),
        F.when(F.col("_all").isNull(), "no lines").when(~named, "no header line").alias("reason"))
    return rows.withColumnRenamed("_file", file_col), report


def write_feed_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a table as CSV files with a header, keeping spaces and empty texts."""
    writer = (df.write.mode("errorifexists").option("header", "true")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .option("escape", '"').option("nullValue", NULL_TEXT).option("emptyValue", '""'))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def load_feed_folder(spark: SparkSession, folder: str, schema: T.StructType, target: str,
                     checkpoint: str, glob: str = "*.csv", exclude: tuple[str, ...] = (),
                     file_col: str = "source_file", max_files_per_batch: int = 100,
                     multi_line: bool = True) -> DataFrame:
    """Load every not yet loaded file of ``folder`` into the Parquet table ``target``.

    Each micro-batch holds whole files, so each file's header is in the same
    batch as its rows. A batch is written under its own batch number with
    overwrite, so a batch replayed after a stop replaces its earlier output
    instead of doubling it. Returns the loaded table.
    """
    width, line_ends, _ = file_layout(spark, folder, glob)
    stream = (spark.readStream.schema(_raw_schema(width))
              .options(**_TEXT_AS_IT_IS, **line_ends, multiLine=multi_line).option("pathGlobFilter", glob)
              .option("maxFilesPerTrigger", max_files_per_batch)
              .csv(folder)
              .withColumns({"_file": F.col("_metadata.file_name"), "_start": F.col("_metadata.file_block_start")}))
    if exclude:
        stream = stream.where(~F.col("_file").isin(list(exclude)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Only this job writes batch folders; a batch replayed after a stop
        # replaces the partial output of its own earlier attempt.
        aligned = align_by_header(batch, schema).withColumnRenamed("_file", file_col)
        aligned.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch={batch_id}")

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    try:
        return spark.read.parquet(target).drop("batch")
    except AnalysisException:
        return spark.createDataFrame(
            [], T.StructType([*schema.fields, T.StructField(file_col, T.StringType())]))
