"""Read and write directory trees on the executors.

Spark's file sources skip names that start with ``_`` or ``.`` and follow symbolic links.
Repositories need the opposite behavior, so trees are listed by custom tasks. The root must be a
directory mounted on all executors or the URI of a file system that Arrow supports.
"""

import os
import posixpath
from collections.abc import Iterator
from contextlib import suppress
from functools import partial

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.text import after_first, before_first
from changewarden.operators.groups import map_rows
from changewarden.operators.rows import union_all
from changewarden.storage.folders import Location
from changewarden.storage.scratch import materialize

# Maximum directories a task lists per starting path; the rest are repartitioned for the next pass.
# Most repositories finish in one pass, while very large ones are spread across tasks.
FOLDERS_PER_TRAVERSAL = 256

_PATHS_PER_TASK = 10_000
_FILES_PER_BATCH = 64


def _get_local_kind(entry: os.DirEntry) -> str:
    if entry.is_symlink():
        return "symlink"
    return "dir" if entry.is_dir() else "file" if entry.is_file() else "special"


def _decode_local_name(entry: os.DirEntry) -> str:
    try:
        return entry.name.decode()
    except UnicodeDecodeError:
        raise ValueError(f"the name of {entry.path!r} is not UTF-8") from None


def _list_children(
    file_system: fs.FileSystem, folder: str
) -> Iterator[tuple[str, str]]:
    """Yield each entry's name and kind. Skip a missing directory; raise on an unreadable one."""
    with suppress(FileNotFoundError):
        if isinstance(file_system, fs.LocalFileSystem):
            with os.scandir(folder.encode()) as entries:
                yield from (
                    (_decode_local_name(e), _get_local_kind(e)) for e in entries
                )
        else:
            for entry in file_system.get_file_info(fs.FileSelector(folder)):
                yield entry.base_name, "file" if entry.is_file else "dir"


def _traverse_folders(
    file_system: fs.FileSystem, base: str, budget: int, starts: Iterator[dict]
) -> Iterator[tuple]:
    for start in starts:
        stack, folder_count = [start["path"]], 1
        while stack:
            folder = stack.pop()
            for name, kind in _list_children(file_system, posixpath.join(base, folder)):
                path = posixpath.join(folder, name)
                should_descend = kind == "dir" and folder_count < budget
                if should_descend:
                    stack.append(path)
                    folder_count += 1
                yield path, kind, kind == "dir" and not should_descend


def _repartition_paths(paths: DataFrame, count: int) -> DataFrame:
    cores = paths.sparkSession.sparkContext.defaultParallelism
    return paths.repartition(max(1, min(count, cores), count // _PATHS_PER_TASK))


def list_tree(
    spark: SparkSession, root: str, folders_per_visit: int = FOLDERS_PER_TRAVERSAL
) -> DataFrame:
    """Recursively list the ``path`` and ``kind`` of every entry under ``root``."""
    traverse = partial(_traverse_folders, *Location(spark, str(root)).open_in_tasks())
    schema = "path string, kind string, is_pending boolean"
    pending = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    budget = 1
    listings = []
    while True:
        listings.append(
            materialize(map_rows(pending, partial(traverse, budget), schema))
        )
        pending = listings[-1].filter("is_pending").select("path")
        if not (count := pending.count()):
            return union_all(listings).drop("is_pending")
        pending = _repartition_paths(pending, count)
        budget = folders_per_visit


def find_entries(
    spark: SparkSession, root: str, id_col: str, predicate: Column | None = None
) -> DataFrame:
    """List the entries laid out as ``root/<id>/<rel_path>``, repartitioned across tasks.

    Returns the numeric ID in the column named by ``id_col``, then ``rel_path``, ``kind`` and the
    ``path`` relative to the root. ``predicate`` filters on ``rel_path`` and ``kind``.
    """
    entries = list_tree(spark, root).select(
        before_first("path", "/").try_cast("bigint").alias(id_col),
        after_first("path", "/").alias("rel_path"),
        "kind",
        "path",
    )
    entries = (entries if predicate is None else entries.filter(predicate)).dropna()
    return _repartition_paths(entries, entries.count())


def _read_entries(
    file_system: fs.FileSystem, base: str, entries: Iterator[dict]
) -> Iterator[tuple]:
    for entry in entries:
        full_path = posixpath.join(base, entry.pop("path"))
        content = None
        modified_at = None
        if entry["kind"] == "file":
            with suppress(FileNotFoundError, PermissionError):
                with file_system.open_input_file(full_path) as file:
                    content = file.read()
                modified_at = file_system.get_file_info(full_path).mtime
        yield *entry.values(), content, modified_at


def scan_trees(
    spark: SparkSession, root: str, id_col: str, predicate: Column | None = None
) -> DataFrame:
    """Return the ``find_entries`` rows with ``content`` and ``modified_at`` instead of ``path``.

    Content is preserved byte for byte, and is null unless the entry is a readable file.
    """
    entries = map_rows(
        find_entries(spark, root, id_col, predicate),
        partial(_read_entries, *Location(spark, str(root)).open_in_tasks()),
        f"{id_col} bigint, rel_path string, kind string, content binary, modified_at timestamp",
        _FILES_PER_BATCH,
    )
    return entries.withColumn("content", F.col("content").cast("string"))


def _write_partition(
    file_system: fs.FileSystem, base: str, files: Iterator[dict]
) -> Iterator[tuple]:
    for file in files:
        if {"", ".", ".."} & set(file["path"].split("/")):
            raise ValueError(f"refusing to write to the unsafe path {file['path']!r}")
        full_path = posixpath.join(base, file["path"])
        file_system.create_dir(posixpath.dirname(full_path))
        with file_system.open_output_stream(full_path, compression=None) as stream:
            stream.write(file.pop("content").encode())
        yield tuple(file.values())


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Lazily write each row's ``content`` to ``root/<path>`` and return the remaining columns.

    Saving the result triggers the writes and produces their manifest. Task retries are
    idempotent: they write the same bytes to the same paths.
    """
    manifest_schema = files.drop("content").schema.toDDL()
    write = partial(
        _write_partition, *Location(files.sparkSession, str(root)).open_in_tasks()
    )
    return map_rows(files, write, manifest_schema)
