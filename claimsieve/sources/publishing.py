"""Fixed-path exports for tools that do not support this library's numbered commits."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.sources.exports import write_csv
from claimsieve.sources.folders import Folder, OwnedFile, OwnedFolder

# Files published by this process, keyed by folder and name. Only these may be replaced.
_owned_exports: dict[str, dict[str, OwnedFile]] = {}


def check_publishable(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError unless the path is new, empty, or an export from this process.

    The library only deletes files that it wrote in the current run, and writing alongside other
    files would make readers treat two sets of claims as one dataset.
    """
    folder = Folder(spark, path)
    if unowned_names := sorted(
        set(folder.names()) - set(_owned_exports.get(folder.qualified(), ()))
    ):
        raise FileExistsError(
            f"{path} holds {unowned_names[0]}, which this run did not write; clear it or name a new path"
        )


def publish_claims(claims: DataFrame, path: str) -> None:
    """Write the claims directly to a folder as CSV files with headers and no auxiliary files.

    All files are staged before any is moved into place, so a failed write leaves the previous
    export intact. Files are then swapped one at a time; use `export_claims` if readers need an
    atomic swap. See `check_publishable` for what may be replaced.
    """
    spark = claims.sparkSession
    check_publishable(spark, path)
    published = _owned_exports.setdefault(Folder(spark, path).qualified(), {})
    staging = OwnedFolder(spark, path, "_unfinished")
    try:
        write_csv(claims, f"{staging.path}/claims")
        while published:
            published.popitem()[1].remove()
        for name in Folder(spark, f"{staging.path}/claims").files("part-*.csv"):
            published[name] = staging.move_out(f"claims/{name}", f"{path}/{name}")
    finally:
        staging.remove()
