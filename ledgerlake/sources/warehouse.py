"""Parquet tables with atomic commits.

Spark's ``overwrite`` mode clears a directory before writing and can't write to a table it is reading.
Each write therefore goes to a new directory, and a small versioned manifest then lists the directories
that make up the table. Partial writes are never visible. A table supports only one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.functions.dates import to_naive_utc, truncate_to_day
from ledgerlake.operators.incremental import upsert_latest
from ledgerlake.schema import DATE, LOAD_DAY_COLUMN, TEXT
from ledgerlake.sources.files import Folder, escape_glob
from ledgerlake.sources.scratch import new_scratch_path
from ledgerlake.sources.views import refresh_dependent_views

LAYERS = ("bronze", "silver", "gold")
# Write directories are named like partitions so that Spark can order rows by the write that produced them.
_WRITE_ID_COLUMN = "write_id"


@dataclass(frozen=True)
class _Manifest:
    """A table version's active directories. Rows in ``corrections`` supersede earlier rows with the same ``keys``."""

    number: int = 0
    folders: Sequence[str] = ()
    corrections: Sequence[str] = ()
    correction_rows: int = 0
    keys: Sequence[str] = ()
    by_load_day: bool = False
    schema: dict | None = None
    stamp: str | None = None
    replaced_at: str | None = None
    batch_id: int = -1


class Table:
    """A Parquet table stored in its own directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._last_read: tuple[_Manifest, DataFrame | None] = _Manifest(), None
        self._reading = Lock()

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for a stream writing to this table, colocated so that the two stay in sync."""
        return self.folder / "_checkpoint"

    @property
    def stamp(self) -> datetime | None:
        """The timestamp of the last run that wrote to the table."""
        return _parse_timestamp(self._pointer().stamp)

    @property
    def replaced_at(self) -> datetime | None:
        """The timestamp of the last run that overwrote the table; later runs only appended."""
        return _parse_timestamp(self._pointer().replaced_at)

    @property
    def next_batch_id(self) -> int:
        return self._pointer().batch_id + 1

    def exists(self) -> bool:
        return self.folder.exists(_manifest_path(1))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch is already committed, e.g. when Spark replays it after a restart."""
        return batch_id < self.next_batch_id

    def read(self, with_load_day: bool = False) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes.

        ``with_load_day`` retains the partition column, if there is one, to allow partition pruning.
        """
        manifest = self._pointer()
        if not manifest.number:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        # Views are built concurrently, so lock to let them share a single file listing.
        with self._reading:
            cached_manifest, df = self._last_read
            if manifest != cached_manifest:
                df = self._scan(manifest, manifest.folders)
                if manifest.corrections:
                    corrections_df = self._scan(manifest, manifest.corrections)
                    df = upsert_latest(
                        df,
                        corrections_df,
                        manifest.keys,
                        [_WRITE_ID_COLUMN],
                        manifest.correction_rows,
                    )
                self._last_read = manifest, df
        return (
            df.drop(_WRITE_ID_COLUMN, LOAD_DAY_COLUMN)
            if manifest.by_load_day and not with_load_day
            else df.drop(_WRITE_ID_COLUMN)
        )

    def read_last_write(self) -> DataFrame:
        """Return only the rows of the latest ``append`` or ``replace``, without listing or opening earlier files."""
        manifest = self._pointer()
        if not manifest.number:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        df = self._scan(
            manifest, sorted([*manifest.folders, *manifest.corrections])[-1:]
        )
        return (
            df.drop(_WRITE_ID_COLUMN, LOAD_DAY_COLUMN)
            if manifest.by_load_day
            else df.drop(_WRITE_ID_COLUMN)
        )

    def read_if_exists(self) -> DataFrame | None:
        return self.read() if self.exists() else None

    def touch(self, schema: StructType, stamp: datetime | None = None) -> None:
        """Record a run that adds no rows, creating an empty table if none exists."""
        if stamp or not self.exists():
            self._commit(self._pointer(), schema, stamp, None)

    def replace(
        self,
        df: DataFrame,
        stamp: datetime | None = None,
        batch_id: int | None = None,
        by_load_day: bool = False,
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        ``by_load_day`` partitions by the date of ``loaded_at``, which suits data already clustered by load.
        """
        manifest = self._pointer()
        layout = {
            "folders": [self._write(manifest, df, by_load_day)],
            "corrections": [],
            "by_load_day": by_load_day,
        }
        layout |= {
            "correction_rows": 0,
            "replaced_at": _format_timestamp(stamp) or manifest.stamp,
        }
        self._commit(manifest, df.schema, stamp, batch_id, **layout)

    def append(
        self,
        df: DataFrame,
        stamp: datetime | None = None,
        batch_id: int | None = None,
        by_load_day: bool = False,
        replacing: Sequence[str] = (),
    ) -> None:
        """Append ``df`` unless ``batch_id`` is already committed. The first write determines the partitioning.

        Pass the table's key columns as ``replacing`` to upsert; ``df`` must then have one row per key. Upserts are
        merge-on-read: existing data is not read or rewritten, but every read incurs a join until ``compact`` is run.
        """
        manifest = self._pointer()
        if manifest.schema and _column_types(
            StructType.fromJson(manifest.schema)
        ) != _column_types(df.schema):
            raise ValueError(
                f"{df.schema.simpleString()} is not the schema of {self.folder.path}"
            )
        if batch_id is not None and batch_id <= manifest.batch_id:
            return
        by_load_day = manifest.by_load_day if manifest.folders else by_load_day
        new_folder = self._write(manifest, df, by_load_day)
        if replacing and manifest.folders:
            count = (
                manifest.correction_rows + self._scan(manifest, [new_folder]).count()
            )
            layout = {
                "corrections": [*manifest.corrections, new_folder],
                "correction_rows": count,
                "keys": replacing,
            }
            self._commit(manifest, df.schema, stamp, batch_id, **layout)
        else:
            self._commit(
                manifest,
                df.schema,
                stamp,
                batch_id,
                folders=[*manifest.folders, new_folder],
                by_load_day=by_load_day,
            )

    def compact(self) -> None:
        """Rewrite the table to merge any pending corrections. Loads never compact automatically."""
        manifest = self._pointer()
        if manifest.corrections:
            self.replace(self.read(), by_load_day=manifest.by_load_day)

    def unused_folders(self) -> list[str]:
        """List the directories of superseded or uncommitted writes, for a retention job to delete between runs."""
        manifest = self._pointer()
        return [
            self.folder / name
            for name in sorted(
                {*self.folder.names()} - {*manifest.folders, *manifest.corrections}
            )
        ]

    def _pointer(self) -> _Manifest:
        """Load the latest manifest. Versions are contiguous, so an exponential search avoids a directory listing."""
        upper_bound = 1
        while self.folder.exists(_manifest_path(upper_bound)):
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        latest = upper_bound // 2 + bisect_left(
            candidates,
            True,
            key=lambda version: not self.folder.exists(_manifest_path(version)),
        )
        return (
            _Manifest(**json.loads(self.folder.read_text(_manifest_path(latest))))
            if latest
            else _Manifest()
        )

    def _commit(
        self,
        manifest: _Manifest,
        schema: StructType,
        stamp: datetime | None,
        batch_id: int | None,
        **layout: object,
    ) -> None:
        new_manifest = asdict(manifest) | layout
        new_manifest |= {
            "number": manifest.number + 1,
            "schema": schema.jsonValue(),
            "stamp": _format_timestamp(stamp) or manifest.stamp,
        }
        new_manifest |= {} if batch_id is None else {"batch_id": batch_id}
        self.folder.create_text(
            _manifest_path(manifest.number + 1), json.dumps(new_manifest)
        )
        refresh_dependent_views(self.spark, self.folder.path)

    def _write(self, manifest: _Manifest, df: DataFrame, by_load_day: bool) -> str:
        name = f"{_WRITE_ID_COLUMN}={manifest.number + 1:010d}-{uuid4().hex}"
        if by_load_day:
            df.withColumn(
                LOAD_DAY_COLUMN, truncate_to_day("loaded_at")
            ).write.partitionBy(LOAD_DAY_COLUMN).parquet(self.folder / name)
        else:
            df.write.parquet(self.folder / name)
        return name

    def _scan(self, manifest: _Manifest, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add(_WRITE_ID_COLUMN, TEXT)
        reader = self.spark.read.schema(
            schema.add(LOAD_DAY_COLUMN, DATE) if manifest.by_load_day else schema
        )
        return reader.option("basePath", self.folder.path).parquet(
            *[escape_glob(self.folder / name) for name in folders]
        )


class Warehouse:
    """A directory of tables, addressed by layer and name. It holds all state that persists between runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._tables: dict[tuple[str, str], Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, layer: str, name: str) -> Table:
        if (layer, name) not in self._tables:
            self._tables[layer, name] = Table(self.spark, f"{self.root}/{layer}/{name}")
        return self._tables[layer, name]

    def tables(self) -> list[Table]:
        """List all tables that have at least one commit."""
        root = Folder(self.spark, self.root)
        candidates = [
            self.table(layer, name) for layer in LAYERS for name in root.names(layer)
        ]
        return [table for table in candidates if table.exists()]

    @property
    def bronze(self) -> Table:
        """All raw records as strings, with their source file and load time."""
        return self.table("bronze", "ledger")

    @property
    def withdrawn_loads(self) -> Table:
        """Loads superseded by a reload of their files. Their rows remain in bronze but are excluded downstream."""
        return self.table("bronze", "withdrawn_loads")

    @property
    def silver(self) -> Table:
        """Cleaned and typed records."""
        return self.table("silver", "ledger")

    @property
    def quarantine(self) -> Table:
        """Rejected records in their raw form, each with its rejection reason."""
        return self.table("silver", "quarantine")

    @property
    def check_results(self) -> Table:
        """Data quality check results for the last run."""
        return self.table("silver", "check_results")

    @property
    def check_log(self) -> Table:
        """Data quality check results for each batch of the continuous load."""
        return self.table("silver", "check_log")

    @property
    def latest_customer_rows(self) -> Table:
        """Each customer's latest ledger row, used by incremental loads."""
        return self.table("silver", "latest_customer_rows")

    @property
    def history(self) -> Table:
        """Customer version history. It records the state observed by each run, so rebuilds never modify it."""
        return self.table("gold", "customer_snapshot")

    def gold(self, name: str) -> Table:
        return self.table("gold", name)


def read_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """Read a table by layer and name from the warehouse at ``root``."""
    return Warehouse(spark, root).table(layer, name).read()


def write_table(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Overwrite a table with ``df`` and read it back."""
    table = Warehouse(df.sparkSession, root).table(layer, name)
    table.replace(df)
    return table.read()


def _manifest_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _format_timestamp(stamp: datetime | None) -> str | None:
    return stamp and to_naive_utc(stamp).isoformat()


def _parse_timestamp(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
