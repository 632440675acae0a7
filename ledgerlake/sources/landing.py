"""Read CSV files of any size from the landing directory, mapping fields to columns by position."""

from collections.abc import Sequence
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.functions.dates import timestamp_literal, utc_now
from ledgerlake.schema import RAW_SCHEMA
from ledgerlake.sources.csv_records import CsvRecords
from ledgerlake.sources.files import Folder, escape_glob
from ledgerlake.sources.scratch import Scratch

FILE_PATTERN = "*.csv"
# Source CSV dialect: quotes are escaped by doubling, and both empty fields and \N mean null.
CSV_OPTIONS = {
    "escape": '"',
    "nullValue": r"\N",
    "emptyValue": r"\N",
    "mode": "PERMISSIVE",
}

_QUOTED_VALUE_PATTERN = r'(\A|,)"(?:[^"]++|"")*+"'
_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


class Delivery:
    """Reader for the top-level ``*.csv`` files in a directory, or only those listed in ``names``.

    ``cut_off`` lists truncated files, which end inside a quoted value and yield no records. When used as a
    context manager, it releases its scratch table on exit, after which its DataFrames can't be read.
    """

    def __init__(
        self, spark: SparkSession, landing: str, names: Sequence[str] | None = None
    ):
        _pin_split_size(spark)
        folder = Folder(spark, landing)
        if names is None:
            names = [
                row.source_file_name for row in list_files(spark, landing).collect()
            ]
        lines_df = spark.read.text(
            [escape_glob(folder / name) for name in names], lineSep="\n"
        ).selectExpr(
            "_metadata.file_name AS file",
            "_metadata.file_block_start AS split",
            "value AS text",
        )
        self._scratch = Scratch(spark, "splits")
        self._records = CsvRecords(lines_df, self._scratch)
        self.cut_off = [unquote(name) for name in self._records.cut_off]

    def __enter__(self) -> "Delivery":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._scratch.__exit__(*exc_info)

    def records(self) -> DataFrame:
        """Return the unparsed, non-blank records: ``source_file_name``, ``is_header`` and ``text``."""
        text = F.when(
            F.endswith("text", F.lit("\r")), F.left("text", F.length("text") - 1)
        ).otherwise(F.col("text"))
        return (
            self._records.read()
            .select(
                _decode_file_name(F.col("file")).alias("source_file_name"),
                "is_header",
                text.alias("text"),
            )
            .filter(F.trim("text") != "")
        )

    def rows(self, schema: StructType = RAW_SCHEMA) -> DataFrame:
        """Parse the non-header records using ``schema`` and include their ``source_file_name``."""
        fields = F.inline(F.array(parse_csv_record("text", schema)))
        return self.records().filter("NOT is_header").select(fields, "source_file_name")


def read_raw_csv(
    spark: SparkSession, landing: str, schema: StructType = RAW_SCHEMA
) -> DataFrame:
    """Read the top-level ``*.csv`` files in a directory, adding ``source_file_name`` to each record.

    Headers and blank records are dropped, missing fields are null and extra fields are ignored.
    An empty directory yields no rows, and a truncated file raises a ``ValueError`` that names it.
    Spark ignores files whose names start with ``_`` or ``.``.
    """
    delivery = Delivery(spark, landing)
    if delivery.cut_off:
        raise ValueError(
            f"a quoted value is never closed in {', '.join(delivery.cut_off)}"
        )
    return delivery.rows(schema)


def list_files(spark: SparkSession, landing: str) -> DataFrame:
    """Return the ``source_file_name`` of each non-empty, top-level ``*.csv`` file, without opening any."""
    folder = Folder(spark, landing)
    paths = [folder.pattern(FILE_PATTERN)] if folder.has_match(FILE_PATTERN) else []
    return _select_file_names(
        folder,
        spark.read.load(paths, "binaryFile", _LISTING_SCHEMA, recursiveFileLookup=True),
    )


def stream_files(
    spark: SparkSession, landing: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the file names that ``list_files`` would return, emitting each once as its file arrives."""
    folder = Folder(spark, landing)
    # By default Spark skips a new file that is a week older than the newest one it has seen.
    reader = spark.readStream.options(
        maxFileAge=f"{2**63 - 1}ms", recursiveFileLookup=True
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return _select_file_names(
        folder, reader.load(folder.pattern(FILE_PATTERN), "binaryFile", _LISTING_SCHEMA)
    )


def file_names_to_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Return ``names`` as a ``source_file_name`` column, via one slash-delimited literal (names have no slashes)."""
    names_array = F.array_remove(F.split(F.lit("/".join(names)), "/"), "")
    return spark.range(0, 1, 1, 1).select(
        F.explode(names_array).alias("source_file_name")
    )


def parse_csv_record(column: str, schema: StructType = RAW_SCHEMA) -> Column:
    """Parse the CSV record in ``column`` into a struct, mapping fields to ``schema`` by position.

    Spark's parser treats U+FFFF as end of input and carries the remainder over into the next record, so
    records containing that character are split with a regex instead.
    """
    unquoted_value = """if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    raw_fields = rf"""regexp_extract_all(`{column}` || ',', r'("(?:[^"]++|"")*+"[^,]*+|[^,]*+),')"""
    values = rf"transform({raw_fields}, field -> nullif(nullif({unquoted_value}, ''), r'\N'))"
    struct_fields = ", ".join(
        f"get(fields, {index}) AS `{name}`" for index, name in enumerate(schema.names)
    )
    regex_parsed = F.expr(
        f"transform(array({values}), fields -> struct({struct_fields}))[0]"
    )
    csv_parsed = F.from_csv(column, schema.toDDL(), CSV_OPTIONS)
    return F.when(F.col(column).contains("\uffff"), regex_parsed).otherwise(csv_parsed)


def field_count(column: str) -> Column:
    """Count the fields of the CSV record in ``column``, ignoring commas inside quoted values."""
    unquoted = F.regexp_replace(column, _QUOTED_VALUE_PATTERN, "$1")
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def with_lineage(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add ``loaded_at``, defaulting to the current UTC time, to records that already have a source file name."""
    return df.withColumn("loaded_at", timestamp_literal(loaded_at or utc_now()))


def _pin_split_size(spark: SparkSession) -> None:
    """Pin the split size so both scans use the same splits. By default it varies with the number of live executors."""
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set(
            "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
        )


def _select_file_names(folder: Folder, files_df: DataFrame) -> DataFrame:
    """Select top-level file names, excluding the contents of subdirectories that match ``*.csv``."""
    path = F.regexp_replace("_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", "")
    top_level_df = files_df.filter(F.regexp_count(path, F.lit("/")) == folder.depth + 1)
    return top_level_df.select(
        _decode_file_name(F.col("_metadata.file_name")).alias("source_file_name")
    )


def _decode_file_name(file_name: Column) -> Column:
    """Decode Spark's percent-encoded file name, preserving plus signs that ``url_decode`` would turn into spaces."""
    decoded = F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B")))
    return F.when(file_name.contains("%"), decoded).otherwise(file_name)
