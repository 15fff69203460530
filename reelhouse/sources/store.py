"""A Parquet table store with atomic multi-table commits.

Parquet has no transactions, so data is never modified in place. Every write goes to a new folder, and each
release (store version) has a small JSON manifest listing the folders of each table. Writes only become visible
when the next manifest is created. A failed job leaves the previous release intact, and a running query can
read its files until they are reclaimed. Only one writer at a time is supported.

Row-level deletes are recorded in a small deletion vector table, which readers anti-join until the table is rewritten.
"""

import copy
import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.session import PARQUET_CODEC, map_concurrently, new_scratch_path
from reelhouse.sources import filesystem

_UNPARTITIONED = ""
_PARTITION_FOLDER = "part"

# Deleted rows are tracked per file block. File paths exclude the root so that the warehouse can be relocated.
_BLOCK_ROWS = 2048
_ROW_POSITION_EXPRS = {
    "_file": "substring_index(_metadata.file_path, '/', -2)",
    "_block": f"_metadata.row_index div {_BLOCK_ROWS}",
    "_offset": f"smallint(_metadata.row_index % {_BLOCK_ROWS})",
}
# Approximate memory limit for a table's deletion vectors, which are broadcast on read.
STRUCK_LIST_BYTES = 32 * 2**20


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema and an optional ``serial`` surrogate key column.

    For partitioned tables, the SQL expression ``part`` assigns rows to partitions that can be read and replaced
    independently.
    """

    name: str
    ddl: str
    serial: str | None = None
    part: str = "batch_id"

    @cached_property
    def schema(self) -> StructType:
        """The schema parsed from the DDL."""
        return StructType.fromDDL(self.ddl)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the schema's columns in order and cast them to their declared types."""
        return rows.selectExpr(*self.schema.names).to(self.schema)

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in ``rows``."""
        return [name for (name,) in rows.selectExpr(self.part).distinct().collect()]


@dataclass
class _Manifest:
    number: int = 0
    generation: int = 0
    folders: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    last_keys: dict[str, dict[str, int]] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)
    struck: dict[str, dict[str, int]] = field(default_factory=dict)


class _WriteResult(NamedTuple):
    folder: str
    size: int
    last_key: int


class DeleteResult(NamedTuple):
    """The number of rows to delete (``size``) and whether the delete was applied (``done``)."""

    size: int
    done: bool


def _deletion_vector_table(table: Table) -> Table:
    return Table(
        f"{table.name}_struck",
        "_struck_file string, _struck_block bigint, _struck_offsets array<smallint>",
    )


class StoreSnapshot:
    """A read-only view of the tables in one release."""

    def __init__(self, spark: SparkSession, root: str, manifest: _Manifest):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables = f"{self.root}/tables"
        self._release = manifest

    @property
    def progress(self) -> dict[str, Any]:
        """Job progress metadata, committed atomically with the tables."""
        return self._release.progress

    def parts(self, table: Table) -> list[str]:
        """Return the table's sorted partition names."""
        return sorted(self._release.folders.get(table.name, {}))

    def folders(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the table's data folders, optionally limited to ``partitions``."""
        folders_by_partition = self._release.folders.get(table.name, {})
        selected = folders_by_partition if partitions is None else partitions
        return [
            f"{self._tables}/{folder}"
            for part in selected
            for folder in folders_by_partition.get(part, [])
        ]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table as of this snapshot, unaffected by later commits. A table never written reads as empty."""
        if self.has_struck_rows(table):
            return self.read_placed(table, partitions).drop(*_ROW_POSITION_EXPRS)
        return self._load(table, self.folders(table, partitions))

    def read_placed(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include the row position columns required by :meth:`Transaction.strike`."""
        if not (folders := self.folders(table, partitions)):
            return empty_table(
                self.spark,
                f"{table.ddl}, _file string, _block bigint, _offset smallint",
            )
        rows = self._load(table, folders).selectExpr(
            "*", *(f"{expr} as {name}" for name, expr in _ROW_POSITION_EXPRS.items())
        )
        if not self.has_struck_rows(table):
            return rows
        is_deleted = F.expr(
            "_file = _struck_file and _block = _struck_block and array_contains(_struck_offsets, _offset)"
        )
        return rows.join(
            F.broadcast(self.read(_deletion_vector_table(table))),
            is_deleted,
            "left_anti",
        )

    def has_struck_rows(self, table: Table) -> bool:
        """Return whether the table's files contain soft-deleted rows."""
        return table.name in self._release.struck

    def last_key(self, table: Table, without: Collection[str] = ()) -> int:
        """Return the surrogate key high-water mark (at least 0), excluding the partitions in ``without``."""
        max_keys = self._release.last_keys.get(table.name, {})
        return max(
            (max_key for part, max_key in max_keys.items() if part not in without),
            default=0,
        )

    def _load(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(*folders)

    def _part_folders(self, folder: str) -> list[str]:
        return filesystem.list_names(
            self.spark, f"{self._tables}/{folder}", f"{_PARTITION_FOLDER}=*"
        )


class Transaction(StoreSnapshot):
    """An uncommitted release that can read its own writes. Threads may write to different tables concurrently."""

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` and return the number of rows written."""
        result = self._write(table, rows)
        self._release.folders.pop(table.name, None)
        self._forget_struck(table)
        self._enlist(table, _UNPARTITIONED, result.folder, result.last_key)
        return result.size

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table and return them as read back from storage."""
        result = self._write(table, rows)
        self._enlist(table, _UNPARTITIONED, result.folder, result.last_key)
        return self._load(table, [f"{self._tables}/{result.folder}"])

    def write_parts(
        self, table: Table, rows: DataFrame, replacing: Collection[str] = ()
    ) -> int:
        """Append ``rows`` in one folder per partition and return the number of rows written.

        If ``replacing`` is given, all rows must belong to those partitions. Each is overwritten, even if it
        receives no new rows.
        """
        # Use a literal for a single partition so that Spark skips sorting by the partition column.
        partition_col = F.lit(*replacing) if len(replacing) == 1 else F.expr(table.part)
        result = self._write(table, rows, partition_col)
        self.drop_parts(table, replacing)
        for name in self._part_folders(result.folder):
            self._enlist(
                table,
                name.partition("=")[2],
                f"{result.folder}/{name}",
                result.last_key,
            )
        return result.size

    def replace_parts(self, table: Table, rows: DataFrame) -> int:
        """Overwrite an entire partitioned table with ``rows`` and return the number of rows written.

        Surrogate keys continue from the maximum key in ``rows``.
        """
        self.drop_parts(table, self.parts(table))
        self._release.last_keys.pop(table.name, None)
        self._forget_struck(table)
        return self.write_parts(table, rows)

    def drop_parts(self, table: Table, partitions: Collection[str]) -> None:
        """Drop ``partitions`` from the table as of this release."""
        for part in partitions:
            self._release.folders.get(table.name, {}).pop(part, None)

    def strike(self, table: Table, rows_to_delete: DataFrame) -> DeleteResult:
        """Soft-delete rows returned by :meth:`read_placed` using deletion vectors, without rewriting data files.

        The delete is skipped if more than half of the stored rows would be marked as deleted, or if the deletion
        vectors would be too large to broadcast. The caller should then rewrite the table instead.
        """
        vector_table = _deletion_vector_table(table)
        observation = Observation()
        vectors = (
            rows_to_delete.groupBy("_file", "_block")
            .agg(F.collect_list("_offset"))
            .toDF(*vector_table.schema.names)
        )
        vectors = vectors.observe(
            observation,
            F.expr("coalesce(sum(size(_struck_offsets)), 0) as rows"),
            F.expr(
                "coalesce(sum(2 * size(_struck_offsets) + octet_length(_struck_file) + 64), 0) as bytes"
            ),
        )
        result = self._write(vector_table, vectors)
        if not result.size:
            return DeleteResult(0, done=True)
        previous_totals = self._release.struck.get(table.name, {})
        totals = {
            name: previous_totals.get(name, 0) + increment
            for name, increment in observation.get.items()
        }
        stored_row_count = self._load(table, self.folders(table)).count()
        if (
            within_limits := 2 * totals["rows"] <= stored_row_count
            and totals["bytes"] <= STRUCK_LIST_BYTES
        ):
            self._release.struck[table.name] = totals
            self._enlist(vector_table, _UNPARTITIONED, result.folder, result.last_key)
        return DeleteResult(observation.get["rows"], within_limits)

    def _forget_struck(self, table: Table) -> None:
        self._release.struck.pop(table.name, None)
        self._release.folders.pop(_deletion_vector_table(table).name, None)

    def _write(
        self, table: Table, rows: DataFrame, partition_col: Column | None = None
    ) -> _WriteResult:
        folder = filesystem.new_owned_folder_path(
            f"{self._tables}/{table.name}", f"{self._release.number:06d}"
        )
        observation = Observation()
        metrics = F.expr("count(*) as size"), F.expr(
            f"greatest(max({table.serial or 0}), 0) as last_key"
        )
        rows = table.conform(rows).observe(observation, *metrics)
        if partition_col is None:
            writer = rows.write
        else:
            writer = rows.withColumn(
                _PARTITION_FOLDER, partition_col
            ).write.partitionBy(_PARTITION_FOLDER)
        writer.parquet(folder, compression=PARQUET_CODEC)
        return _WriteResult(folder.removeprefix(f"{self._tables}/"), **observation.get)

    def _enlist(self, table: Table, part: str, folder: str, last_key: int) -> None:
        self._release.folders.setdefault(table.name, {}).setdefault(part, []).append(
            folder
        )
        if table.serial:
            max_keys = self._release.last_keys.setdefault(table.name, {})
            max_keys[part] = max(max_keys.get(part, 0), last_key)


class TableStore(StoreSnapshot):
    """The tables under ``root``, as of the latest release when this store was opened or last committed."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, _Manifest())
        self._releases = f"{self.root}/releases"
        if names := self._release_names():
            self._release = _Manifest(
                **json.loads(
                    filesystem.read_text(spark, f"{self._releases}/{names[-1]}")
                )
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "TableStore":
        """Create an empty store in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @contextmanager
    def publishing(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it if the context exits without an exception."""
        manifest = copy.deepcopy(self._release)
        manifest.number += 1
        yield Transaction(self.spark, self.root, manifest)
        self._publish(manifest)

    def pinned(self) -> StoreSnapshot:
        """Return a snapshot of the current release that is unaffected by later commits."""
        return StoreSnapshot(self.spark, self.root, self._release)

    def save(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, commit, and read it back."""
        with self.publishing() as txn:
            txn.replace(table, rows)
        return self.read(table)

    def compact(self, tables: Collection[Table]) -> None:
        """Rewrite any of ``tables`` that have soft-deleted rows, so that :meth:`reclaim` can free the space."""
        if tables_to_compact := [
            table for table in tables if self.has_struck_rows(table)
        ]:
            with self.publishing() as txn:
                map_concurrently(
                    self.spark,
                    lambda table: txn.replace_parts(table, txn.read(table)),
                    tables_to_compact,
                )

    def reset(self) -> None:
        """Commit a release in which all tables, logs and stream checkpoints are empty."""
        self._publish(
            _Manifest(
                number=self._release.number + 1, generation=self._release.generation + 1
            )
        )

    def log_folder(self, name: str) -> str:
        """Return a folder for files that must persist even without a commit. The path changes after a reset."""
        return f"{self.root}/logs/{self._release.generation:06d}/{name}"

    def retired_folders(self) -> list[str]:
        """List unreferenced table folders left by overwrites, resets or failed jobs, excluding in-progress loads."""
        referenced = {
            folder
            for parts in self._release.folders.values()
            for part in parts.values()
            for folder in part
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for table in filesystem.list_names(self.spark, self._tables, "*"):
            for name in filesystem.list_names(
                self.spark, f"{self._tables}/{table}", "[0-9]*-*"
            ):
                if (folder := f"{table}/{name}") in referenced_parents:
                    candidates += [
                        f"{folder}/{part}" for part in self._part_folders(folder)
                    ]
                elif int(name.partition("-")[0]) <= self._release.number:
                    candidates.append(folder)
        return [
            f"{self._tables}/{folder}"
            for folder in candidates
            if folder not in referenced
        ]

    def reclaim(self) -> list[str]:
        """Delete unreferenced folders and old manifests owned by this process, and return the folders skipped.

        Readers of earlier releases lose their files. Files written by other processes are left to a retention job.
        """
        for name in self._release_names()[:-1]:
            filesystem.remove_if_owned(self.spark, f"{self._releases}/{name}")
        return [
            folder
            for folder in self.retired_folders()
            if not filesystem.remove_if_owned(self.spark, folder)
        ]

    def read_all_files(self, table: Table) -> DataFrame:
        """Read all of the table's data files, including those that no release references."""
        folder = f"{self._tables}/{table.name}"
        if not filesystem.exists(self.spark, folder):
            return empty_table(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(
            folder, recursiveFileLookup=True
        )

    def _release_names(self) -> list[str]:
        return filesystem.list_names(self.spark, self._releases, "*.json")

    def _publish(self, manifest: _Manifest) -> None:
        name = f"{manifest.number:012d}.json"
        if any(existing_name >= name for existing_name in self._release_names()):
            raise FileExistsError(
                f"Another writer has published to {self.root} in the meantime."
            )
        filesystem.create_text_file(
            self.spark, self._releases, name, json.dumps(asdict(manifest))
        )
        self._release = manifest


def weekly_partition(column: str) -> str:
    """Return a ``Table.part`` expression that partitions by the week of a timestamp column."""
    return f"string(date_sub(date({column}), weekday(date({column}))))"


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty, so that joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)
