"""The archive as CSV files ``YEAR/STATION.csv``: written from landed lines, and read with a fixed schema.

Only the 16 core columns are bound, by position.  Files carry different
subsets of the optional trailing columns, so binding any of those would
misread the files that lack it.

The files are read line by line and each line is parsed by itself, under the
same rules as landed lines.  Spark's CSV reader would not do: it takes the
first line that is not blank for the header, and turns a damaged line into a
row of NULLs.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.session import use_utc
from stationflow.sources.archive import classify_lines, current_versions, readings_of


def archive_glob(root: str, year: int | None = None) -> str:
    """The file pattern of all years, or of one year, below an archive root."""
    return f"{root.rstrip('/')}/{year if year is not None else '*'}/*.csv"


# Writing ---------------------------------------------------------------------------

def _write_files(batches: Iterator[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    """Write lines sorted by path and number to a file for each path; yields path and number of lines.

    A file gets its name when it is complete, so a task that is lost or runs
    twice leaves no partial file under it.
    """
    store, base = fs.FileSystem.from_uri(root)
    path, out, draft, written = None, None, "", 0

    def finish() -> pa.RecordBatch:
        out.close()
        store.move(draft, posixpath.join(base, path))
        return pa.RecordBatch.from_pydict({"path": [path], "n_lines": pa.array([written], pa.int64())})

    for batch in batches:
        starts = [0, *(pc.indices_nonzero(pc.not_equal(batch["path"][1:], batch["path"][:-1])).to_numpy() + 1), batch.num_rows]
        for start, stop in zip(starts, starts[1:]):
            part = batch.slice(start, stop - start)
            if not part.num_rows:
                continue
            if part["path"][0].as_py() != path:
                if out is not None:
                    yield finish()
                path, written = part["path"][0].as_py(), 0
                folder, name = posixpath.split(posixpath.join(base, path))
                store.create_dir(folder, recursive=True)
                draft = posixpath.join(folder, f"_{name}.{uuid.uuid4().hex}")
                out = store.open_output_stream(draft)
                if part["line_no"][0].as_py() != 1:
                    out.write(b"\n")
                    written = 1
            out.write("".join(f"{line}\n" for line in part["line"].to_pylist()).encode())
            written += part.num_rows
    if out is not None:
        yield finish()


def land_files(lines: DataFrame, root: str) -> DataFrame:
    """Write the current version of every landed path as the file ``root/path``; path and number of lines of each.

    Lines are written unchanged and in order, each ended by a newline; a
    missing first line is written as an empty one.  Files are dealt over the
    tasks and written line by line, so a file's size does not matter.  ``root``
    is a URI, or an absolute path, that all executors can write to.
    """
    current = current_versions(lines).select("path", "line_no", "line")
    dealt = current.repartition("path").sortWithinPartitions("path", "line_no")
    written = dealt.mapInArrow(lambda batches: _write_files(batches, root), "path string, n_lines bigint")
    return written.checkpoint()


# Reading ---------------------------------------------------------------------------

def _without_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out the first line of every file.  A task has the lines of its file parts in order, part by part."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        before = pa.concat_arrays([pa.array([last], pa.string()), batch["file"].slice(0, batch.num_rows - 1)])
        same_file = pc.fill_null(pc.equal(batch["file"], before), False)
        last = batch["file"][batch.num_rows - 1].as_py()
        yield batch.filter(pc.or_(same_file, pc.greater(batch["start"], 0)))


def _path_below_root(file: Column) -> Column:
    """``YEAR/STATION.csv`` of a file's URI."""
    return F.try_url_decode(F.replace(F.regexp_extract(file, "([^/]+/[^/]+)$", 1), F.lit("+"), F.lit("%2B")))


def _readings(text: DataFrame) -> DataFrame:
    """Path and core columns of every well-formed line after a file's first."""
    lines = (text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
             .mapInArrow(_without_first_lines, "file string, start bigint, value string"))
    body = lines.select(_path_below_root(F.col("file")).alias("path"), F.lit(None).cast("int").alias("line_no"),
                        F.col("value").alias("line"))
    return readings_of(classify_lines(body), keep=("path",))


def scan_observations(spark: SparkSession, path_glob: str) -> DataFrame:
    """Typed readings of every archive file that matches ``path_glob``.

    Returns the file's path, as ``YEAR/STATION.csv``, and the 16 core columns
    for every well-formed line after a file's first.  A line that is not
    well-formed is left out and changes no other.
    """
    use_utc(spark)
    return _readings(spark.read.option("lineSep", "\n").text(path_glob))


def start_csv_ingest(spark: SparkSession, archive_root: str, store_path: str, checkpoint: str,
                     available_now: bool = True, max_file_age: str = "3650d"):
    """Take newly landed ``YEAR/STATION.csv`` files into a year-partitioned Parquet store.

    Spark's file source records every file it has read, by path, in the
    checkpoint, so a file is taken once: a later, longer version landing
    under a path already read is not read again.  The Parquet file sink
    commits each micro-batch through its metadata log, so a stop and restart
    neither loses nor repeats a file.  ``max_file_age`` keeps old but unseen
    files eligible (the default would skip files a week older than the
    newest).  Read the store with ``spark.read.parquet(store_path)``, which
    follows the sink's log.
    """
    use_utc(spark)
    text = (spark.readStream.option("lineSep", "\n")
            .option("pathGlobFilter", "*.csv")
            .option("recursiveFileLookup", "true")
            .option("maxFileAge", max_file_age)
            .text(archive_root))
    writer = (_readings(text).drop("path").withColumn("year", F.year("DATE")).writeStream.format("parquet")
              .partitionBy("year")
              .option("path", store_path)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
