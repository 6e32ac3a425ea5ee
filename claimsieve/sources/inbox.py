"""Read delivered files, including those with names that Spark cannot read directly.

Spark's readers silently skip names starting with `_` or `.`, even when requested explicitly, and
treat a colon in a name as a URI scheme delimiter. Such files are aliased through a Hadoop ViewFs
mount table scoped to a single read. No files are moved or copied, and executors read and split
them as usual.
"""

import re
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrameReader, SparkSession
from pyspark.sql.functions import lit, replace, substring_index, unhex, url_decode, when

from claimsieve.sources.folders import Folder, literal_path

_VIEW_PREFIX = "claimsieve-inbox-"

# Auxiliary files created by writers: markers, checksums and in-progress uploads.
_IGNORED_FILE_PATTERN = re.compile(
    r"_SUCCESS|_COMMITTED|\..*\.crc|.*\._COPYING_", re.DOTALL
)
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*", re.DOTALL)

# Hadoop's default local file system fails its checksum lookup if a name contains a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def list_delivered_files(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding markers, checksums and partial uploads."""
    return [
        name
        for name in Folder(spark, folder).names()
        if not _IGNORED_FILE_PATTERN.fullmatch(name)
    ]


def open_files(
    spark: SparkSession, path: str, file_names: Collection[str] | None = None
) -> tuple[DataFrameReader, list[str]]:
    """Return a reader and its input paths for a file, a whole folder or `file_names` in it."""
    folder = Folder(spark, path)
    if folder.is_file():
        parent, _, name = folder.qualified().rpartition("/")
        return open_files(spark, parent, [name])
    if file_names is None:
        special_files = folder.files("{[._]*,*:*}")
        file_names = [
            name for name in special_files if not _IGNORED_FILE_PATTERN.fullmatch(name)
        ]
        linked_names, direct_paths = set(filter(_is_hidden, file_names)), [folder.path]
    else:
        linked_names = {name for name in file_names if _is_hidden(name) or ":" in name}
        direct_paths = [
            f"{folder.path}/{name}" for name in file_names if name not in linked_names
        ]
    reader = spark.read
    paths = list(map(literal_path, direct_paths))
    mount_table = _VIEW_PREFIX + uuid.uuid4().hex
    if any(":" in name for name in file_names):
        reader.options(**_NO_CHECKSUM_OPTIONS)
    for name in sorted(linked_names):
        link = f"/{name.encode().hex()}"
        reader.option(
            f"fs.viewfs.mounttable.{mount_table}.link.{link}", folder.uri_of(name)
        )
        paths.append(f"viewfs://{mount_table}{link}")
    return reader, paths


def original_file_name(path: Column) -> Column:
    """The name under which a file came, from its `_metadata.file_path` in `open_files`."""
    name = substring_index(path, "/", -1)
    is_linked = path.startswith(f"viewfs://{_VIEW_PREFIX}")
    # Spark reports the name as part of a URI, where "+" is literal and must not become a space.
    decoded = url_decode(replace(name, lit("+"), lit("%2B")))
    return when(is_linked, unhex(name).cast("string")).otherwise(decoded)


def _is_hidden(name: str) -> bool:
    return bool(_HIDDEN_FILE_PATTERN.fullmatch(name))
