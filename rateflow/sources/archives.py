"""Read the members of zip archive drops as a line table.

A ``mapInPandas`` task opens each archive with the standard ``zipfile`` module, first reads all of it
to see that it is whole, and then unpacks its members line by line in bounded batches. A damaged
archive gives one row that names its problem, and no lines. Work spreads over archives: a zip cannot
be split, so a single very large input should arrive as plain text instead (and a file or a binary
value is loaded whole, up to 2 GB).
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Sequence
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rateflow.sources.tables import RAW_LINES_SCHEMA

LINES_PER_BATCH = 50_000


def _problem_of(content: bytes) -> str | None:
    """Why the archive cannot be read in full with its checksums, or None for a sound one."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            bad = zf.testzip()
        return f"wrong checksum: {bad}" if bad else None
    except Exception as error:  # zipfile, its decompressors and its text decoding raise many types on damaged bytes
        return f"{type(error).__name__}: {error}"


def _unpack(batches: Iterator[pd.DataFrame], members: tuple[str, ...]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for archive, content in zip(batch["archive"], batch["content"]):
            if problem := _problem_of(content):
                yield pd.DataFrame({"archive": [archive], "member": None, "line_no": None, "line": None, "problem": problem})
                continue
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    if info.is_dir() or (members and not info.filename.endswith(members)):
                        continue
                    with zf.open(info) as member:
                        lines = (line.removesuffix(b"\n").decode("utf-8", errors="replace") for line in member)
                        start = 1
                        while chunk := list(islice(lines, LINES_PER_BATCH)):
                            line_no = range(start, start + len(chunk))
                            yield pd.DataFrame({"archive": archive, "member": info.filename, "line_no": line_no, "line": chunk, "problem": None})
                            start += len(chunk)


def unpack_archives(archives: DataFrame, members: Sequence[str] = ()) -> DataFrame:
    """(archive, member, line_no, line, problem): the lines of all members of ``archives`` (archive, content).

    A damaged archive has a single row with its ``problem``; its other columns are NULL. ``members``
    optionally keeps only members whose name ends with one of them. Lines end at ``\\n`` only, so a
    carriage return stays part of its line.
    """
    wanted = tuple(members)
    schema = T.StructType([*RAW_LINES_SCHEMA, T.StructField("problem", T.StringType())])
    return archives.select("archive", "content").mapInPandas(lambda batches: _unpack(batches, wanted), schema)


def read_archive_lines(
    spark: SparkSession, paths: str | Sequence[str], members: Sequence[str] = (), recursive: bool = False
) -> DataFrame:
    """Lines of every member of the sound zip archives at ``paths`` (files, folders or globs).

    ``recursive`` also finds archives in the subfolders of a folder. See ``unpack_archives``,
    which also tells the damaged ones.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(paths).withColumnRenamed("path", "archive")
    return unpack_archives(files, members).where("problem IS NULL").drop("problem")
