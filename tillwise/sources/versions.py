"""Versioned output folders, where new output supersedes the old without deleting it.

Data is written to a new subfolder, then published by a numbered commit record under ``_commits``.
Readers follow the latest commit, so they never see partial output, and an interrupted job leaves
the previous version intact. Each folder supports a single writer at a time.
"""

import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillwise.sources import files

_SUBFOLDER = re.compile(r"v([0-9]+)-[0-9a-f]{8}")

PIECES_PER_MERGE = 8


class VersionedFolder:
    """A folder's commit log, as of the time it was opened."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = self._count_commits()
        self.head = self._record(self.commits) if self.commits else {}

    def history(self) -> Iterator[dict]:
        """Iterate over all commit records, newest first."""
        return map(self._record, range(self.commits, 0, -1))

    def new_name(self) -> str:
        """Generate a subfolder name that is unique across write attempts, including failed ones."""
        return f"v{self.commits + 1:06d}-{uuid.uuid4().hex[:8]}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def commit(self, record: dict) -> None:
        """Commit ``record``. Fails if another writer has committed since the folder was opened."""
        files.create_json(self.spark, self._record_path(self.commits + 1), record)
        self.commits += 1
        self.head = record

    def _record_path(self, number: int) -> str:
        return self.path(f"_commits/{number:09d}.json")

    def _record(self, number: int) -> dict:
        return files.read_json(self.spark, self._record_path(number))

    def _count_commits(self) -> int:
        """Count commits by exponential search. Numbers are contiguous, so no listing is needed."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._record_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def count_segments_to_compact(number: int) -> int:
    """Return how many of the latest segments to compact into the ``number``-th append.

    Compaction is tiered: every ``PIECES_PER_MERGE`` segments in a tier merge into one in the next.
    This keeps both the segment count and write amplification low as appends accumulate.
    """
    if number == 0 or number % PIECES_PER_MERGE:
        return 0
    return PIECES_PER_MERGE - 1 + count_segments_to_compact(number // PIECES_PER_MERGE)


@contextmanager
def replacing(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield an output path, and commit it as the current version of ``root`` on success."""
    folder = VersionedFolder(spark, root)
    name = folder.new_name()
    yield folder.path(name)
    folder.commit({"pieces": [name]})


def get_current_paths(spark: SparkSession, root: str) -> list[str]:
    """Return the current version's data paths, or ``[root]`` if the folder is unversioned."""
    folder = VersionedFolder(spark, root)
    return (
        [folder.path(name) for name in folder.head["pieces"]]
        if folder.commits
        else [root]
    )


def find_unused_paths(spark: SparkSession, root: str) -> list[str]:
    """Return superseded or abandoned subfolders that the current version does not reference.

    Excludes in-progress writes. Model folders are skipped entirely, since their earlier versions
    must remain loadable.
    """
    folder = VersionedFolder(spark, root)
    if "pieces" not in folder.head:
        return []
    referenced = {
        name.split("/")[0]
        for name in folder.head["pieces"] + folder.head.get("upserts", [])
    }
    matches = filter(
        None, map(_SUBFOLDER.fullmatch, files.list_subfolders(spark, root))
    )
    return [
        folder.path(m[0])
        for m in matches
        if int(m[1]) <= folder.commits and m[0] not in referenced
    ]
