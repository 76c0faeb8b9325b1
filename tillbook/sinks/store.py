"""A versioned table store with atomic multi-table commits.

A job writes regular Spark tables to its own directories, `<table>/release=<id>/`, and then commits one
small JSON index that lists the current directories of every table. Nothing is overwritten or deleted, so a job
can read the table it is replacing, partial writes from a failed job are invisible to readers, and every
earlier snapshot remains readable. Only one job at a time may publish to a store.

For appends, an index lists only the directories added since an `earlier` index, which keeps its size bounded.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.sinks.folders import Folder
from tillbook.sources.feeds import create_empty_df
from tillbook.tasks import get_fixed_partition_count, inherit_job_context

_INDEX_FOLDER = "_releases"
_CONCURRENT_WRITES = 12


@dataclass(frozen=True)
class Table:
    """Storage layout of a table. A rerun replaces partitions at the level of the first `partition_by` column.

    With `order_by`, each partition is sorted across its files when they are read in file name order.
    """

    name: str
    schema: str | None = None
    partition_by: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    descending: bool = False
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def ordering(self) -> list:
        return [
            F.desc(column) if self.descending else F.asc(column)
            for column in self.order_by
        ]


class Store:
    """The published tables under one root directory."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        index_files = [
            name for name in self.folder.names(_INDEX_FOLDER) if name.endswith(".json")
        ]
        self._known_release = max(
            (int(name.removesuffix(".json")) for name in index_files), default=0
        )

    @property
    def latest_release(self) -> int:
        """The latest published release number, or 0 if there is none."""
        while self.folder.exists(_get_index_path(self._known_release + 1)):
            self._known_release += 1
        return self._known_release

    def tagged(self, tag: str) -> int | None:
        """Return the number of the latest release tagged with `tag`, if any."""
        return self._index(self.latest_release)["tags"].get(tag)

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been published, even if empty."""
        return table.name in self._index(self.latest_release)["tables"]

    def read(
        self,
        table: Table,
        partitions: Collection[str] | None = None,
        release: int | None = None,
    ) -> DataFrame:
        """Read the table, or only the given `partitions`, as of `release` (the latest by default).

        A table with a declared schema reads as empty until it is first written.
        """
        return _load_table(self, table, self._entry(table, release), partitions)

    def parts(self, table: Table, release: int | None = None) -> list[str]:
        """List the table's data directories, relative to the table root."""
        return _list_partition_paths(self, table, self._entry(table, release))

    def paths(self, table: Table) -> list[str]:
        """List the full paths of the table's current data directories, for external readers."""
        return [
            f"{self.folder.location}/{table.name}/{path}" for path in self.parts(table)
        ]

    def superseded(self) -> list[str]:
        """List directories that are safe to expire because they belong to no current table, tagged release or running job."""
        latest = self.latest_release
        index, superseded_paths = self._index(latest), []
        protected_prefixes = tuple(
            map(_get_release_prefix, [latest + 1, *index["tags"].values()])
        )
        for name in index["tables"]:
            unreferenced = set(self.folder.names(name)) - {
                path.partition("/")[0] for path in self.parts(Table(name))
            }
            expirable = (
                path
                for path in unreferenced
                if path.startswith("release=")
                and not path.startswith(protected_prefixes)
            )
            superseded_paths += [
                f"{self.folder.location}/{name}/{path}" for path in expirable
            ]
        return sorted(superseded_paths)

    def retire(self, tag: str) -> None:
        """Remove `tag`, so that its release's data can be expired once it has been replaced."""
        with self.release() as release:
            if release.tags.pop(tag, None) is None:
                raise ValueError(
                    f"nothing is kept under {tag} in {self.folder.location}"
                )

    @contextmanager
    def release(self, tag: str | None = None) -> Iterator[Release]:
        """Stage changes and commit them atomically when the block exits without an error.

        A tagged release can be looked up by its `tag`, and its data is protected from expiry until the tag is retired.
        """
        number = self.latest_release + 1
        previous_index = self._index(number - 1)
        with ThreadPoolExecutor(_CONCURRENT_WRITES) as write_pool:
            release = Release(self, number, previous_index, write_pool)
            yield release
            tags = release.tags | ({tag: number} if tag else {})
            index = {
                "tables": release.entries(),
                "progress": release.progress,
                "tags": tags,
            }
        self.folder.create_text(
            _get_index_path(number), json.dumps(index, ensure_ascii=False, indent=1)
        )

    def _entry(self, table: Table, release: int | None) -> dict | None:
        return self._index(self.latest_release if release is None else release)[
            "tables"
        ].get(table.name)

    def _index(self, number: int) -> dict:
        if number == 0:
            return {"tables": {}, "progress": {}, "tags": {}}
        return json.loads(self.folder.read_text(_get_index_path(number)))


class Release:
    """Staged, uncommitted changes. Writes run as concurrent Spark jobs; `read` blocks on its table's pending write.

    `progress` holds metadata that is committed together with the tables, such as the last batch of a stream.
    """

    def __init__(
        self,
        store: Store,
        number: int,
        previous_index: dict,
        write_pool: ThreadPoolExecutor,
    ):
        self.number = number
        self.progress: dict = previous_index["progress"]
        self.tags: dict[str, int] = previous_index["tags"]
        self._store = store
        self._tables: dict[str, dict] = previous_index["tables"]
        self._writers = write_pool
        self._writing: dict[str, Future] = {}

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        carried: DataFrame | None = None,
    ) -> None:
        """Replace the whole table, or only `partitions`. Target partitions with no rows in `df` become empty.

        `carried` holds rows carried over from a table without `order_by`. They are already grouped by partition, so
        they skip the shuffle and are written to separate files alongside `df`.
        """
        retained_paths = (
            []
            if partitions is None
            else [
                path
                for path in self.parts(table)
                if _parse_partition_value(path) not in partitions
            ]
        )
        output_df = (
            _repartition_for_write(df, table)
            if carried is None
            else carried.unionByName(_repartition_for_write(df, table))
        )
        self._start_writing(table, output_df, {"parts": retained_paths}, partitions)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` to the table, leaving existing data unchanged."""
        entry = self._entry(table.name) or {"parts": []}
        if entry["parts"] and table.name not in self._writing:
            entry = {"parts": [], "earlier": self.number - 1}
        self._start_writing(table, _repartition_for_write(df, table), entry, None)

    def has(self, table: Table) -> bool:
        return table.name in self._tables or table.name in self._writing

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, including this release's staged changes."""
        return _load_table(self._store, table, self._entry(table.name), partitions)

    def written(self, table: Table) -> DataFrame:
        """Read only the rows that this release has written to the table."""
        entry = self._entry(table.name)
        written_paths = [
            path
            for path in entry["parts"]
            if path.startswith(_get_release_prefix(self.number))
        ]
        return _load_table(
            self._store,
            table,
            {"schema": entry["schema"], "parts": written_paths},
            None,
        )

    def parts(self, table: Table) -> list[str]:
        return _list_partition_paths(self._store, table, self._entry(table.name))

    def entries(self) -> dict[str, dict]:
        """Wait for all writes, and return the schema and data directories of every table."""
        return {
            name: self._entry(name) for name in sorted({*self._tables, *self._writing})
        }

    def _entry(self, name: str) -> dict | None:
        return (
            self._writing[name].result()
            if name in self._writing
            else self._tables.get(name)
        )

    def _start_writing(
        self,
        table: Table,
        df: DataFrame,
        base_entry: dict,
        allowed_partitions: Collection[str] | None,
    ) -> None:
        self._entry(table.name)
        write = inherit_job_context(self._store.spark, self._write)
        self._writing[table.name] = self._writers.submit(
            write, table, df, base_entry, allowed_partitions
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        base_entry: dict,
        allowed_partitions: Collection[str] | None,
    ) -> dict:
        release_dir = _get_release_prefix(self.number) + uuid.uuid4().hex[:8]
        writer = df.write.format(table.format).options(**table.options)
        writer.save(
            f"{self._store.folder.location}/{table.name}/{release_dir}",
            partitionBy=list(table.partition_by) or None,
        )
        paths = [release_dir]
        if table.partition_by:
            paths = [
                f"{release_dir}/{name}"
                for name in self._store.folder.names(f"{table.name}/{release_dir}")
                if "=" in name
            ]
        if allowed_partitions is not None and (
            unexpected := sorted(
                set(map(_parse_partition_value, paths)) - set(allowed_partitions)
            )
        ):
            raise ValueError(
                f"{table.name} was given rows of partitions that it is not replacing: {unexpected}"
            )
        return base_entry | {
            "schema": df.schema.toNullable().toDDL(),
            "parts": sorted([*base_entry["parts"], *paths]),
        }


def _repartition_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Repartition and sort for the table's layout, so that small partitions get one file and large ones are split."""
    if table.partition_by and table.order_by:
        sort_cols = [*table.partition_by, *table.ordering()]
        return df.repartitionByRange(
            get_fixed_partition_count(df.sparkSession), *sort_cols
        ).sortWithinPartitions(*sort_cols)
    if table.order_by:
        return df.orderBy(*table.ordering())
    return df.hint("rebalance", *table.partition_by) if table.partition_by else df


def _load_table(
    store: Store, table: Table, entry: dict | None, partitions: Collection[str] | None
) -> DataFrame:
    if not (entry or table.schema):
        raise FileNotFoundError(
            f"no table {table.name} has been published in {store.folder.location}"
        )
    schema = table.schema or entry["schema"]
    base_path = f"{store.folder.location}/{table.name}"
    relative_paths = _list_partition_paths(store, table, entry)
    paths = [
        f"{base_path}/{path}"
        for path in relative_paths
        if partitions is None or _parse_partition_value(path) in partitions
    ]
    if not paths:
        return create_empty_df(store.spark, schema)
    df = store.spark.read.load(
        paths, table.format, schema, basePath=base_path, **table.options
    )
    return df.to(StructType.fromDDL(schema))


def _list_partition_paths(store: Store, table: Table, entry: dict | None) -> list[str]:
    paths = []
    while entry:
        paths += entry["parts"]
        entry = store._entry(table, entry.get("earlier", 0))
    return sorted(paths)


def _parse_partition_value(part: str) -> str:
    """Extract the partition value from a path like `release=<id>/order_date=2024-10-19`."""
    return part.rpartition("=")[2]


def _get_release_prefix(number: int) -> str:
    return f"release=r{number:06d}-"


def _get_index_path(number: int) -> str:
    return f"{_INDEX_FOLDER}/{number:08d}.json"
