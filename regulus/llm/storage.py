"""Intermediate tables in the shared work folder of the session."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulus.session import fresh_location

#: Rows of a file that are told apart.
ROWS_PER_FILE = 1 << 40


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` below the shared work folder and read it back.

    The copy cuts the lineage: later steps read it instead of computing the
    rows again, also after an executor is lost.
    """
    place = fresh_location(frame.sparkSession, purpose)
    frame.write.parquet(place)
    return frame.sparkSession.read.schema(frame.schema).parquet(place)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores before it if the table has such a column."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(frame: DataFrame, name: str) -> DataFrame:
    """Add a number that tells all rows apart, the same whenever and wherever it is computed.

    It stands for the row's place in the files that hold the table, so no copy
    is made.  A frame that isn't read from files is stored first.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    try:
        placed = frame.withColumn(name, place)
    except AnalysisException:
        placed = (frame := stored(frame, "numbered")).withColumn(name, place)
    paths = sorted(r[0] for r in frame.select("_metadata.file_path").distinct().collect())
    file, path = free_name(frame, "file"), free_name(frame, "path")
    files = frame.sparkSession.createDataFrame(list(enumerate(paths)), f"{file} long, {path} string")
    numbers = placed.join(F.broadcast(files), F.col(name)["file_path"] == F.col(path))
    return numbers.withColumn(name, F.col(file) * ROWS_PER_FILE + F.col(name)["row_index"]).select(*frame.columns, name)


def set_apart(frame: DataFrame, *columns: str) -> DataFrame:
    """The named columns, and all others in one struct ``row``, so that no name of theirs clashes."""
    return frame.select(F.struct(*(F.col(f"`{c}`") for c in frame.columns if c not in columns)).alias("row"), *columns)


def put_back(frame: DataFrame, *columns: str) -> DataFrame:
    """Undo ``set_apart``; other columns added since are dropped."""
    return frame.select("row.*", *columns)
