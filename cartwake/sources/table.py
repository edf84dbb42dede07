"""Tables stored as plain Parquet folders, with one subfolder per write.

Spark's `overwrite` deletes the old rows before the new ones exist, and its `append` duplicates rows when a
job is rerun. Each write therefore goes to its own numbered subfolder, which becomes visible to readers only
once it is committed. An interrupted job leaves the table unchanged.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields, replace
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwake.sources.files import WRITE, WriteFolder, CommitLog

# A row passed to `Table.upsert` with this column set to true deletes its key.
TOMBSTONE_COLUMN = "_deleted"

WRITES_PER_COMPACTION = 8
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Events are stored in several layers of the lake, so stronger compression than Spark's default is worth the cost.
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_CODEC = "zstd"


@dataclass(frozen=True)
class TableLayout:
    """A table's storage layout. With a `key`, reads return the latest row per key, ranking `preferred` rows first."""

    key: Sequence[str] = ()
    preferred: str | None = None
    partition_by: Sequence[str] = ()


class SourceOffset(NamedTuple):
    """The position up to which a table has consumed a source. Committed with the rows to detect replays."""

    source: str
    position: int


class PendingWrite(NamedTuple):
    """An uncommitted write, not yet visible to readers of the table.

    `read` includes the `_`-prefixed columns that the table itself hides. `drop_unpartitioned` deletes the rows
    whose first partition column is null, so a single pass can also produce rows for another destination.
    """

    rows: int
    read: Callable[[], DataFrame]
    drop_unpartitioned: Callable[[], None]


type Hook = Callable[[PendingWrite], None]
type Narrowing = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _Details:
    """Metadata committed with each write. The latest write's metadata describes the table."""

    layout: TableLayout
    schema: dict | None = None
    positions: Mapping[str, int] = field(default_factory=dict)

    def position(self, source: str) -> int:
        return self.positions.get(source, -1)

    def after(
        self, schema: StructType, offset: SourceOffset | None = None
    ) -> "_Details":
        visible_schema = StructType(
            [column for column in schema if not column.name.startswith("_")]
        )
        positions = (
            {**self.positions, offset.source: offset.position}
            if offset
            else self.positions
        )
        return replace(self, schema=visible_schema.jsonValue(), positions=positions)


class Table:
    """A folder-backed table. `layout` takes effect when the table is created and is stored in its metadata."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout | None = None
    ):
        self.spark = spark
        self._writes = CommitLog(spark, path)
        self.path = self._writes.folder.path
        self._layout = layout or TableLayout()

    def exists(self) -> bool:
        return bool(self._writes.current())

    def last_write(self) -> int:
        """Return the sequence number of the latest write, or -1 if there is none."""
        return max((write.last for write in self._writes.current()), default=-1)

    def position(self, source: str) -> int:
        """Return the position of the last `SourceOffset` committed for `source`, or -1 if there is none."""
        return self._details(self._writes.current()).position(source)

    def folders(self) -> list[str]:
        """Return the folders holding the current data files, for tools other than Spark."""
        return [self._writes.path(write) for write in self._writes.current()]

    def read(
        self, predicate: Column | None = None, narrow: Narrowing | None = None
    ) -> DataFrame:
        """Return a snapshot of the table. Later writes don't affect the returned DataFrame.

        `predicate` is applied before deduplication by key so that it can skip files. If it matches one version
        of a key, it must match all later versions. The same applies to `narrow`, which may be a join.
        """
        commits = self._writes.current()
        if not commits:
            raise FileNotFoundError(f"there is no table at {self.path}")
        metadata = self._details(commits)
        rows = self._scan(metadata, commits)
        rows = rows if predicate is None else rows.where(predicate)
        rows = narrow(rows) if narrow else rows
        if not metadata.layout.key:
            return rows
        latest = (
            _get_latest_per_key(rows, metadata.layout)
            if len(commits) > 1
            else rows.drop(WRITE)
        )
        return latest.where(f"{TOMBSTONE_COLUMN} IS NOT TRUE").drop(TOMBSTONE_COLUMN)

    def read_since(self, position: int) -> tuple[DataFrame | None, int]:
        """Return the rows written after sequence number `position` (None if no writes follow) and the new position."""
        new_commits = [
            write for write in self._writes.current() if write.last > position
        ]
        if not new_commits:
            return None, position
        return (
            self._scan(self._details(new_commits), new_commits).drop(
                WRITE, TOMBSTONE_COLUMN
            ),
            new_commits[-1].last,
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._writes.publish(
                self._writes.draft(0, 0), asdict(_Details(self._layout).after(schema))
            )

    def replace(
        self,
        rows: DataFrame,
        offset: SourceOffset | None = None,
        before_publishing: Hook | None = None,
    ) -> int:
        """Overwrite the table with `rows` and return the row count. If the hook raises, the table is unchanged."""
        metadata = self._details(self._writes.current()).after(rows.schema, offset)
        draft = self._writes.draft_next(replacing=True)
        return self._store(
            _cluster_by_key(rows, metadata.layout), draft, metadata, before_publishing
        )

    def append(
        self,
        rows: DataFrame,
        offset: SourceOffset | None = None,
        before_publishing: Hook | None = None,
    ) -> int:
        """Append `rows`, if any, and return the row count. A no-op if the table has already reached `offset`."""
        commits = self._writes.current()
        metadata = self._details(commits)
        if offset is not None and metadata.position(offset.source) >= offset.position:
            return 0
        draft = self._writes.draft_next()
        return self._store(
            rows,
            draft,
            metadata.after(rows.schema, offset),
            before_publishing,
            skip_empty=bool(commits),
        )

    def has_key(self) -> bool:
        return bool(self._details(self._writes.current()).layout.key)

    def upsert(self, changes: DataFrame, offset: SourceOffset | None = None) -> int:
        """Insert, update or delete one row for each key in `changes`. Only the changed rows are written."""
        if not self.has_key():
            raise ValueError(f"the table at {self.path} has no key")
        return self.append(changes, offset)

    def follow(
        self,
        source: "Table",
        source_name: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> int:
        """Transform and append the rows added to `source` since the offset last committed for `source_name`.

        The new folder spans as many sequence numbers as the source writes it covers. If two jobs run
        concurrently, the folder of the one that read further therefore supersedes the other's.
        """
        commits = self._writes.current()
        metadata = self._details(commits)
        new_rows, end_position = source.read_since(metadata.position(source_name))
        if new_rows is None:
            return 0
        if self._writes.current() != commits:
            # Retry: another job committed concurrently, and the source may have expired the writes it consumed.
            return self.follow(source, source_name, transform)
        rows = transform(new_rows)
        last_write = commits[-1].last if commits else 0
        draft = self._writes.draft(
            last_write + 1, last_write + end_position - metadata.position(source_name)
        )
        return self._store(
            rows,
            draft,
            metadata.after(rows.schema, SourceOffset(source_name, end_position)),
        )

    def retire(self, position: int) -> None:
        """Expire appends up to sequence number `position`. Those written by this instance are physically deleted."""
        expired = [write for write in self._writes.current() if write.last <= position]
        if any(write.first > 0 for write in expired):
            self._writes.publish(
                self._writes.draft(0, expired[-1].last),
                self._writes.details(expired[-1]),
            )
            for write in expired:
                self._writes.folder.remove_if_own(write.name)

    def compact(self, writes: int = WRITES_PER_COMPACTION) -> None:
        """Merge folders into one with larger files whenever `writes` of them accumulate in the same size tier.

        Compacted folders are compacted in turn, so the folder count grows logarithmically with the write count.
        """
        while to_compact := select_writes_to_compact(self._writes.settled(), writes):
            metadata = self._details(to_compact)
            layout = metadata.layout
            rows = self._scan(metadata, to_compact)
            rows = (_get_latest_per_key(rows, layout) if layout.key else rows).hint(
                "rebalance", *layout.partition_by
            )
            self._store(
                _cluster_by_key(rows, layout),
                self._writes.draft(to_compact[0].first, to_compact[-1].last),
                metadata,
            )

    def _details(self, writes: Sequence[WriteFolder]) -> _Details:
        if not writes:
            return _Details(self._layout)
        raw_metadata = self._writes.details(writes[-1])
        layout = TableLayout(
            *(
                raw_metadata["layout"][layout_field.name]
                for layout_field in fields(TableLayout)
            )
        )
        return _Details(layout, raw_metadata["schema"], raw_metadata["positions"])

    def _scan(self, metadata: _Details, writes: Sequence[WriteFolder]) -> DataFrame:
        layout = metadata.layout
        schema = StructType.fromJson(metadata.schema)
        if layout.key:
            schema = schema.add(TOMBSTONE_COLUMN, "boolean").add(WRITE, "string")
        reader = self.spark.read.schema(schema)
        if layout.key or layout.partition_by:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(self._writes.path, writes)).select(
            *schema.fieldNames()
        )

    def _store(
        self,
        rows: DataFrame,
        draft: WriteFolder,
        metadata: _Details,
        before_publishing: Hook | None = None,
        *,
        skip_empty: bool = False,
    ) -> int:
        layout = metadata.layout
        observation = Observation()
        folder = self._writes.folder

        def read_draft() -> DataFrame:
            return self._scan(
                replace(
                    metadata, schema=rows.drop(TOMBSTONE_COLUMN).schema.jsonValue()
                ),
                [draft],
            )

        def drop_null_partition() -> None:
            folder.remove_if_own(
                f"{draft.name}/{layout.partition_by[0]}={_NULL_PARTITION}"
            )

        try:
            writer = rows.observe(observation, F.count("*").alias("rows")).write
            codec = self.spark.conf.get(_CODEC_SETTING, None) or _CODEC
            writer.parquet(
                self._writes.path(draft), "append", list(layout.partition_by), codec
            )
            row_count = observation.get["rows"]
            should_commit = row_count > 0 or not skip_empty
            if should_commit and before_publishing is not None:
                before_publishing(
                    PendingWrite(row_count, read_draft, drop_null_partition)
                )
        except Exception:
            self._writes.abandon(draft)
            raise
        if should_commit:
            self._writes.publish(draft, asdict(metadata))
        else:
            self._writes.abandon(draft)
            folder.remove_if_own(draft.name)
        return row_count


def select_writes_to_compact(
    commits: Sequence[WriteFolder], writes: int
) -> Sequence[WriteFolder]:
    """Return the latest folders if `writes` of them share a size tier (write counts between two powers of `writes`).

    A folder that overwrote the whole table is excluded, as its sequence numbers don't reflect its size.
    """
    appends, limit = [write for write in commits if write.first > 0], writes
    while len(appends) >= writes:
        candidates = list(
            takewhile(
                lambda write, limit=limit: write.last - write.first + 1 < limit,
                reversed(appends),
            )
        )
        same_tier = [
            write
            for write in candidates
            if (write.last - write.first + 1) * writes >= limit
        ]
        if len(same_tier) >= writes:
            return candidates[::-1]
        if len(candidates) == len(appends):
            break
        limit *= writes
    return ()


def _cluster_by_key(rows: DataFrame, layout: TableLayout) -> DataFrame:
    """Sort rows by key within each file so that selective key lookups can skip most Parquet pages."""
    return rows.sortWithinPartitions(*layout.key) if layout.key else rows


def _get_latest_per_key(rows: DataFrame, layout: TableLayout) -> DataFrame:
    sequence_number = F.substring_index(WRITE, "-", 1).cast("bigint")
    priority = (
        F.struct(layout.preferred, sequence_number)
        if layout.preferred
        else sequence_number
    )
    columns = [name for name in rows.columns if name != WRITE]
    aggregates = [
        F.max_by(name, priority).alias(name)
        for name in columns
        if name not in layout.key
    ]
    return rows.groupBy(*layout.key).agg(*aggregates).select(*columns)
