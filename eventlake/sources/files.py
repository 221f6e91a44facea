"""Listing the files of a stored dataset with the DataFrame reader."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def stored_files(spark: SparkSession, path: str) -> list[str]:
    """Files at or below ``path``, which may be a glob: a listing, no file is
    opened.  Nothing stored there yet gives an empty list."""
    try:
        return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def partition_files(
    spark: SparkSession, path: str, partition_by: Sequence[str], key: str, values: Iterable[str]
) -> dict[tuple, set[str]]:
    """Files of each partition folder of ``path`` whose ``key`` is one of
    ``values``, by partition values as text.  Only those folders are listed."""
    wanted = "{" + ",".join(sorted(values)) + "}"
    folders = "/".join(f"{c}={wanted if c == key else '*'}" for c in partition_by)
    found: dict[tuple, set[str]] = {}
    for file in stored_files(spark, f"{path.rstrip('/')}/{folders}"):
        parts = dict(folder.split("=", 1) for folder in file.split("/") if "=" in folder)
        found.setdefault(tuple(parts[c] for c in partition_by), set()).add(file)
    return found
