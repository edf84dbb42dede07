"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession

# Output directories are named as partitions of this column, so Spark can read many in a single scan.
WRITE = "write"
_WRITE_NAME = re.compile(rf"{WRITE}=([0-9]+)-([0-9]+)-[0-9a-f]+")
_MARKER = "_published.json"
_RECORD = "record.json"
_RECORDS_PER_FOLDER = 10_000

# An in-progress write is considered abandoned once this many later writes have started.
GIVEN_UP_AFTER = 256


class Folder:
    """A directory on cluster storage, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made_here: set[str] = set()

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """List the names of entries matching a glob pattern."""
        statuses = self._file_system.globStatus(self._child(pattern))
        if not statuses:
            return []
        # Each entry would cost several Py4J calls, so fetch them all as one string: `{parent/a,parent/b}`.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return [entry[:-1] for entry in listing.split(f"{paths[0].getParent()}/")[1:]]

    def read_json(self, name: str) -> dict:
        stream = self._file_system.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        """Write `content` to a new JSON file. Raise an error if the file already exists."""
        stream = self._file_system.create(self._child(name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. If the destination directory exists, the source is moved into it or left in place."""
        if not self._file_system.rename(
            self._child(name), self._child(new_name)
        ) and not self.has(new_name):
            raise OSError(f"cannot create {self.path}/{new_name}")

    def make_subfolder(self, prefix: str) -> str:
        """Create an empty, uniquely named subdirectory and return its name."""
        name = f"{prefix}{uuid.uuid4().hex[:12]}"
        if not self._file_system.mkdirs(self._child(name)):
            raise OSError(f"cannot create {self.path}/{name}")
        self._made_here.add(name)
        return name

    def remove_if_own(self, name: str) -> None:
        """Delete a subdirectory created by this instance, or an entry inside one. Ignore any other path."""
        if name.partition("/")[0] in self._made_here:
            self._made_here.discard(name)
            self._file_system.delete(self._child(name), True)


class WriteFolder(NamedTuple):
    """An output directory that holds write ID `last` and supersedes earlier writes starting at `first`.

    `is_claimed` is true for a draft whose write ID is reserved in the commit log.
    """

    first: int
    last: int
    name: str
    is_claimed: bool = False


class _LogRecord(NamedTuple):
    """A table snapshot: active writes (`current`), the `highest` write ID used, and in-progress IDs (`under_way`)."""

    current: list[WriteFolder]
    highest: int
    under_way: list[int]


def _get_log_entry_path(version: int) -> str:
    return f"_log/{version // _RECORDS_PER_FOLDER}/{version}"


def _release_claim(record: _LogRecord, write: WriteFolder) -> _LogRecord:
    return record._replace(
        under_way=[
            n for n in record.under_way if n != write.last or not write.is_claimed
        ]
    )


def _get_active_writes(published: Iterable[WriteFolder]) -> list[WriteFolder]:
    """Return the writes that have not been superseded, oldest first."""
    active: list[WriteFolder] = []
    for write in sorted(published, key=lambda write: (-write.last, write.first)):
        if not active or write.last < active[-1].first:
            active.append(write)
    return active[::-1]


class CommitLog:
    """A commit log that tracks the numbered output directories under a path.

    Each commit appends a snapshot of the active writes. Log versions are contiguous, so the latest is found
    with existence checks, and neither readers nor writers need to list the accumulated directories.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._newest_seen: tuple[int, _LogRecord | None] = (0, None)

    def path(self, write: WriteFolder) -> str:
        return f"{self.folder.path}/{write.name}"

    def current(self) -> list[WriteFolder]:
        """Return the published writes that have not been superseded, oldest first."""
        return self._newest()[1].current

    def settled(self) -> list[WriteFolder]:
        """Return the longest suffix of active writes with no in-progress write between them."""
        active, _, pending_ids = self._newest()[1]
        last_gap = max(
            (
                write_id
                for write_id in pending_ids
                if active and write_id < active[-1].last
            ),
            default=-1,
        )
        return [write for write in active if write.first > last_gap]

    def stored(self) -> list[WriteFolder]:
        """Return all writes, complete or not, oldest first. Intended for maintenance, as it lists the directory."""
        matches = filter(
            None, map(_WRITE_NAME.fullmatch, self.folder.names(f"{WRITE}=*"))
        )
        writes = (
            WriteFolder(int(match[1]), int(match[2]), match[0]) for match in matches
        )
        return sorted(writes, key=lambda write: (write.last, -write.first, write.name))

    def superseded(self) -> list[WriteFolder]:
        """Return the completed writes that new readers no longer need."""
        completed, (active, _, pending_ids) = (
            list(filter(self._is_finished, self.stored())),
            self._newest()[1],
        )
        return [
            write
            for write in completed
            if write not in active and write.last not in pending_ids
        ]

    def unfinished(self) -> list[WriteFolder]:
        """Return the writes that are in progress or were aborted."""
        return sorted(
            set(self.stored()).difference(self.current(), self.superseded()),
            key=lambda write: write.last,
        )

    def draft(self, first_id: int, last_id: int) -> WriteFolder:
        """Create an empty output directory for the given range of write IDs."""
        return WriteFolder(
            first_id,
            last_id,
            self.folder.make_subfolder(f"{WRITE}={first_id:09d}-{last_id:09d}-"),
        )

    def draft_next(self, *, replacing: bool = False) -> WriteFolder:
        """Create an empty output directory with the next write ID, which is unique across concurrent writers."""

        def reserve_write_id(record: _LogRecord) -> _LogRecord:
            pending_ids = [
                write_id
                for write_id in record.under_way
                if write_id > record.highest - GIVEN_UP_AFTER
            ]
            return _LogRecord(
                record.current, record.highest + 1, [*pending_ids, record.highest + 1]
            )

        write_id = self._change(reserve_write_id).highest
        return self.draft(0 if replacing else write_id, write_id)._replace(
            is_claimed=True
        )

    def publish(self, write: WriteFolder, metadata: dict) -> None:
        """Commit a write, making it visible to readers along with the `metadata` they need."""

        def add_write(record: _LogRecord) -> _LogRecord:
            if write.is_claimed and write.last not in record.under_way:
                raise TimeoutError(
                    f"{self.path(write)} took so long that it was given up"
                )
            active = _get_active_writes(
                [*record.current, write._replace(is_claimed=False)]
            )
            return _release_claim(
                _LogRecord(active, max(record.highest, write.last), record.under_way),
                write,
            )

        self.folder.write_json(f"{write.name}/{_MARKER}", metadata)
        self._change(add_write)

    def abandon(self, write: WriteFolder) -> None:
        """Abort a draft and release its write ID so that it no longer blocks other operations."""
        self._change(lambda record: _release_claim(record, write))

    def details(self, write: WriteFolder) -> dict:
        return self.folder.read_json(f"{write.name}/{_MARKER}")

    def _is_finished(self, write: WriteFolder) -> bool:
        return self.folder.has(f"{write.name}/{_MARKER}")

    def _newest(self) -> tuple[int, _LogRecord]:
        """Return the latest log version and its record, using exponential search from the cached version."""

        def is_missing(version: int) -> bool:
            return not self.folder.has(f"{_get_log_entry_path(version)}/{_RECORD}")

        (version, record), step = self._newest_seen, 1
        while not is_missing(version + step):
            step *= 2
        if step > 1:
            version = (
                bisect_left(
                    range(version + step),
                    True,
                    lo=version + step // 2 + 1,
                    key=is_missing,
                )
                - 1
            )
            active, highest_id, pending_ids = self.folder.read_json(
                f"{_get_log_entry_path(version)}/{_RECORD}"
            )["record"]
            record = _LogRecord(
                [WriteFolder(*write) for write in active], highest_id, pending_ids
            )
            self._newest_seen = version, record
        if record is None:
            # The table has no commit log yet, so reconstruct its state from the marker files.
            writes = self.stored()
            record = _LogRecord(
                _get_active_writes(filter(self._is_finished, writes)),
                writes[-1].last if writes else 0,
                [],
            )
        return version, record

    def _change(self, change: Callable[[_LogRecord], _LogRecord]) -> _LogRecord:
        """Commit the next log version by renaming a staging directory. One concurrent writer succeeds; others retry."""
        while True:
            version, record = self._newest()
            new_record = change(record)
            target_dir = _get_log_entry_path(version + 1)
            staging_dir = f"{target_dir}-draft-{uuid.uuid4().hex}"
            self.folder.write_json(
                f"{staging_dir}/{_RECORD}", {"draft": staging_dir, "record": new_record}
            )
            self.folder.rename(staging_dir, target_dir)
            if self.folder.read_json(f"{target_dir}/{_RECORD}")["draft"] == staging_dir:
                self._newest_seen = version + 1, new_record
                return new_record
