"""List tar and zip archive entries on the executors without extracting them."""

import posixpath
import stat
import tarfile
import zipfile
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

from pyarrow import ArrowInvalid, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.operators.groups import map_rows
from changewarden.sources.estate import SCHEMAS
from changewarden.sources.trees import find_entries
from changewarden.storage.folders import Location

# Map each format's type codes to entry kinds, excluding regular files.
_TAR_KINDS = {
    tarfile.DIRTYPE: "dir",
    tarfile.SYMTYPE: "symlink",
    tarfile.LNKTYPE: "hardlink",
    tarfile.FIFOTYPE: "fifo",
}
_ZIP_KINDS = {
    stat.S_IFLNK: "symlink",
    stat.S_IFIFO: "fifo",
    stat.S_IFCHR: "device",
    stat.S_IFBLK: "device",
}


def _iter_tar_members(file: BinaryIO) -> Iterator[tuple]:
    with tarfile.open(fileobj=file, mode="r|*", errors="replace") as archive:
        for member in archive:
            kind = "file" if member.isfile() else _TAR_KINDS.get(member.type, "device")
            yield member.name, kind, member.size


def _iter_zip_members(file: BinaryIO) -> Iterator[tuple]:
    with zipfile.ZipFile(file) as archive:
        for member in archive.infolist():
            file_type = stat.S_IFMT(member.external_attr >> 16)
            kind = "dir" if member.is_dir() else _ZIP_KINDS.get(file_type, "file")
            yield member.filename, kind, member.file_size


def _list_archive_entries(
    file_system: fs.FileSystem, base: str, archives: Iterator[dict]
) -> Iterator[tuple]:
    for archive in archives:
        path = posixpath.join(base, archive["path"])
        iter_members = (
            _iter_zip_members
            if path.lower().endswith((".zip", ".jar"))
            else _iter_tar_members
        )
        try:
            with file_system.open_input_file(path) as file:
                for entry_no, member in enumerate(iter_members(file), start=1):
                    yield archive["run_id"], entry_no, *member
        except (tarfile.TarError, zipfile.BadZipFile, ArrowInvalid) as error:
            raise ValueError(f"the archive {path} is damaged") from error


def load_archive_entries(spark: SparkSession, root: str, rel_path: str) -> DataFrame:
    """Load the entries of the archives at ``root/<run_id>/<rel_path>``, in archive order.

    A corrupt archive raises an error, since a partial listing would look like a full workspace.
    """
    is_archive = (F.col("rel_path") == rel_path) & (F.col("kind") == "file")
    archives = find_entries(spark, root, "run_id", is_archive)
    list_entries = partial(
        _list_archive_entries, *Location(spark, str(root)).open_in_tasks()
    )
    return map_rows(archives, list_entries, SCHEMAS["archive_entries"])
