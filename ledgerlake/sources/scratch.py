"""Intermediate results materialized to shared storage so that they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.files import Folder, escape_glob


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/{label}-{uuid4().hex}"


class Scratch:
    """Truncates lineage by writing temporary tables. Unlike checkpoints, they give the join planner accurate sizes.

    When used as a context manager, it deletes its tables on exit. Otherwise they are retained until the
    application ends, since a returned DataFrame may still read them.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = Folder(spark, get_scratch_root(spark))
        self._name = f"{label}-{uuid4().hex}"
        self._tables: list[str] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.discard(self._name)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet and return a DataFrame backed by the written files."""
        name = f"{self._name}/{uuid4().hex}"
        df.write.parquet(self._folder / name)
        self._folder.discard_at_exit(self._name)
        self._tables.append(name)
        return self._spark.read.schema(df.schema).parquet(
            escape_glob(self._folder / name)
        )

    def keep_only(self, df: DataFrame) -> DataFrame:
        """Like ``keep``, but also delete earlier tables. Intended for loops that need only their latest state."""
        materialized_df = self.keep(df)
        while len(self._tables) > 1:
            self._folder.discard(self._tables.pop(0))
        return materialized_df
