"""Surrogate keys and change detection hashes, as 32-character hex strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "||"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hash of the business key columns, or null if any of them is null."""
    first, *rest = [F.col(name).cast("string") for name in columns]
    return F.md5(
        F.concat(first, *[F.concat(F.lit(KEY_SEPARATOR), part) for part in rest])
    )


def hash_diff(*columns: str) -> Column:
    """Hash the columns for change detection, treating nulls as empty strings."""
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *values))
