"""Staged replacement of the fixed-path export directories that external tools read.

Directories are replaced as a set, and previous versions are archived rather than deleted.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tallyhouse.sources.files import FileSystemClient

# Spark, Arrow and Hive all skip names that start with an underscore.
_STAGING_DIR = "_drafts"
_SUPERSEDED_DIR = "_superseded"
_EXPORT_MARKER_FILE = "_exported"


@contextmanager
def replacing(spark: SparkSession, output_dir: str) -> Iterator[Callable[[str], str]]:
    """Yield a function that returns the staging path for the new contents of ``<output_dir>/<name>``.

    On success, each staged directory is moved into place and the previous version is archived under ``_superseded``
    for a retention policy to clean up. On failure, the existing directories are left unchanged. A non-empty
    directory without the export marker file is never replaced.
    """
    fs, staged_names = FileSystemClient(spark), []
    archive_dir = f"{output_dir}/{_SUPERSEDED_DIR}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    with fs.temporary_folder(f"{output_dir}/{_STAGING_DIR}") as staging_dir:

        def get_staging_path(name: str) -> str:
            existing_names = [
                entry.name for entry in fs.entries(f"{output_dir}/{name}")
            ]
            if existing_names and _EXPORT_MARKER_FILE not in existing_names:
                raise FileExistsError(
                    f"{output_dir}/{name} holds something other than an earlier export"
                )
            staged_names.append(name)
            return f"{staging_dir}/{name}"

        yield get_staging_path

        moves = []
        for name in staged_names:
            fs.create(f"{staging_dir}/{name}/{_EXPORT_MARKER_FILE}")
            if fs.exists(f"{output_dir}/{name}"):
                moves.append((f"{output_dir}/{name}", f"{archive_dir}/{name}"))
            moves.append((f"{staging_dir}/{name}", f"{output_dir}/{name}"))
        _move_with_rollback(fs, moves)


def _move_with_rollback(fs: FileSystemClient, moves: list[tuple[str, str]]) -> None:
    for completed_count, (source_path, target_path) in enumerate(moves):
        try:
            fs.move(source_path, target_path)
        except Exception:
            for original_path, moved_path in reversed(moves[:completed_count]):
                fs.move(moved_path, original_path)
            raise


def list_superseded_exports(spark: SparkSession, output_dir: str) -> list[str]:
    """Return the archive directory of each run that replaced previous exports, oldest first."""
    return [
        entry.path
        for entry in FileSystemClient(spark).entries(f"{output_dir}/{_SUPERSEDED_DIR}")
    ]
