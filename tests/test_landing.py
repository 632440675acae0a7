"""Tests for reading and ingesting landing files. All test data, including malformed files, is synthetic."""

import csv
import io
import os
import random
from datetime import datetime

import pytest
from pyspark.sql.types import StructField, StructType

from ledgerlake.audits.files import landing_file_audit
from ledgerlake.plans.ingest import get_quarantined_files, ingest_new_files
from ledgerlake.schema import BRONZE_SCHEMA, TEXT
from ledgerlake.sources.landing import Delivery, read_raw_csv
from tests.support import (
    write_landing_csv,
    sort_rows,
    collect_rows,
    count_shuffled_rows,
    stopping_at,
)

THREE_FIELD_SCHEMA = StructType([StructField(name, TEXT) for name in "abc"])
MONDAY, TUESDAY, WEDNESDAY = (datetime(2026, 9, day) for day in (21, 22, 23))


def read(spark, landing, content: str) -> list[tuple]:
    (landing / "feed.csv").write_bytes(content.encode())
    return collect_rows(read_raw_csv(spark, landing, THREE_FIELD_SCHEMA), "a", "b", "c")


def test_parses_csv_dialect(spark, landing):
    records = {
        "1, padded ,x": ("1", " padded ", "x"),
        '2,"a,b","say ""hi"""': ("2", "a,b", 'say "hi"'),
        '3,"one\n\ntwo,\n""three""","\n"': ("3", 'one\n\ntwo,\n"three"', "\n"),
        '4,\\N,"\\N"': ("4", None, None),
        '5,,""': ("5", None, None),
        "6,short": ("6", "short", None),
        "7,b,c,too,long": ("7", "b", "c"),
        '8,back\\slash,"ends\\"': ("8", "back\\slash", "ends\\"),
        "9,b,c\r": ("9", "b", "c"),
        '10,"b\r\nb","c\r"\r': ("10", "b\r\nb", "c\r"),
        "11,\r": ("11", None, None),
        '12,5" pipe,#c': ("12", '5" pipe', "#c"),
        "#13,\t,é\U0001f600": ("#13", "\t", "é\U0001f600"),
        '14,"""",""""""': ("14", '"', '""'),
        "15,x\uffffy,z": ("15", "x\uffffy", "z"),
        '16,"\uffff,""\n",\\N,extra': ("16", '\uffff,"\n', None),
        '17,TV 55",c': ("17", 'TV 55"', "c"),
        '18",b,"two\nlines"': ('18"', "b", "two\nlines"),
        ",,": (None, None, None),
    }
    content = "\n".join(['﻿"the\nheader",b,c', *records, "", "\r", "  ", "6,short"])
    assert read(spark, landing, content) == sort_rows(
        [*records.values(), ("6", "short", None)]
    )


@pytest.mark.parametrize("split_bytes", [23, 400, 2**27])
def test_preserves_records_across_input_splits(spark, configure, landing, split_bytes):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.openCostInBytes", 0)
    rng = random.Random(split_bytes)
    records = [
        tuple("".join(rng.choices('ab,"\n\\ é', k=rng.randint(1, 12))) for _ in "abc")
        for _ in range(80)
    ]
    content = io.StringIO()
    csv.writer(content).writerows([("a", "b", "c"), *records])
    assert read(spark, landing, content.getvalue()) == sort_rows(records)


@pytest.mark.parametrize(
    "split_bytes, broadcast_lines", [(97, 10_000), (2000, 0), (2**27, 10_000)]
)
def test_preserves_records_with_unescaped_quotes(
    spark, configure, landing, monkeypatch, split_bytes, broadcast_lines
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.openCostInBytes", 0)
    monkeypatch.setattr(
        "ledgerlake.sources.csv_records.MAX_BROADCAST_LINES", broadcast_lines
    )
    rng = random.Random(split_bytes)
    values = {
        'TV 55"': 'TV 55"',
        'a""b': 'a""b',
        "c": "c",
        '",\n"",""\n"': ',\n","\n',
        '"\n\n,"': "\n\n,",
    }
    records = [
        (str(row_id), *rng.choices(list(values), [3, 1, 9, 1, 1], k=2))
        for row_id in range(1000)
    ]
    content = "".join(",".join(record) + "\n" for record in ["abc", *records])
    assert read(spark, landing, content) == sort_rows(
        (row_id, values[b], values[c]) for row_id, b, c in records
    )


def test_only_multiline_records_are_shuffled(spark, landing):
    names = ['"Ann, B."'] * 5000 + ['"two\nlines"'] * 10
    write_landing_csv(landing, "big.csv", *[{"customer_name": name} for name in names])
    assert 10 <= count_shuffled_rows(read_raw_csv(spark, landing)) < 100


def test_large_file_is_split_across_partitions(spark, configure, landing):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    configure("spark.sql.adaptive.enabled", False)
    write_landing_csv(
        landing, "big.csv", *[{"transaction_id": f"T{number}"} for number in range(300)]
    )
    partition_sizes_df = (
        read_raw_csv(spark, landing)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(count for _, count in collect_rows(partition_sizes_df)) < 150


def test_unclosed_quote_raises_error(spark, landing):
    with pytest.raises(Exception, match="never closed in feed.csv"):
        read(spark, landing, 'a,b,c\n1,"cut off\n2,b,c\n')


def test_reads_only_top_level_csv_files(spark, tmp_path, warehouse):
    landing = tmp_path / "in [box] 100%"
    expected_files = [
        "plain.csv",
        "with space (2).csv",
        "a+b %20 #1.csv",
        "[x]{y}*?.csv",
        "zürich.csv",
    ]
    for name in [*expected_files, "upper.CSV", "notes.txt"]:
        write_landing_csv(landing, name, {})
    for subfolder in ("archive", "day=1", "export.csv"):
        write_landing_csv(landing / subfolder, "nested.csv", {})
    assert collect_rows(read_raw_csv(spark, landing), "source_file_name") == sort_rows(
        (name,) for name in expected_files
    )

    ingest_new_files(spark, landing, warehouse.bronze, MONDAY)
    assert collect_rows(warehouse.bronze.read(), "source_file_name") == sort_rows(
        (name,) for name in expected_files
    )


def test_handles_empty_input(spark, landing, warehouse):
    assert read_raw_csv(spark, landing).count() == 0
    ingest_new_files(spark, landing, warehouse.bronze, MONDAY)
    assert warehouse.bronze.read().schema == BRONZE_SCHEMA

    write_landing_csv(landing, "header_only.csv")
    (landing / "no_bytes.csv").touch()
    assert read_raw_csv(spark, landing).count() == 0
    ingest_new_files(spark, landing, warehouse.bronze, TUESDAY)
    assert (warehouse.bronze.read().count(), warehouse.bronze.stamp) == (0, TUESDAY)


def test_ingests_each_file_name_once_regardless_of_modification_time(
    spark, landing, warehouse
):
    write_landing_csv(
        landing, "first.csv", {"transaction_id": "T1"}, {"transaction_id": "T1"}
    )
    os.utime(
        write_landing_csv(landing, "holiday.csv"), (0, datetime(2100, 1, 1).timestamp())
    )
    ingest_new_files(spark, landing, warehouse.bronze, MONDAY)

    write_landing_csv(landing, "first.csv", {"transaction_id": "edited"})
    write_landing_csv(landing, "holiday.csv", {"transaction_id": "filled in later"})
    os.utime(
        write_landing_csv(landing, "ancient.csv", {"transaction_id": "T2"}), (0, 0)
    )
    ingest_new_files(spark, landing, warehouse.bronze, TUESDAY)
    ingest_new_files(spark, landing, warehouse.bronze, WEDNESDAY)

    assert collect_rows(
        warehouse.bronze.read(), "transaction_id", "source_file_name", "loaded_at"
    ) == [
        ("T1", "first.csv", MONDAY),
        ("T1", "first.csv", MONDAY),
        ("T2", "ancient.csv", TUESDAY),
    ]


def test_truncated_file_is_quarantined_until_fixed_without_blocking_other_files(
    spark, landing, warehouse
):
    bronze = warehouse.bronze
    write_landing_csv(landing, "good.csv", {"transaction_id": "T1"})
    write_landing_csv(
        landing,
        "cut+off 1.csv",
        {"transaction_id": "T2"},
        {"transaction_id": "T3", "customer_name": '"cut'},
    )
    for run_time in (MONDAY, TUESDAY):
        ingest_new_files(spark, landing, bronze, run_time)
    assert collect_rows(get_quarantined_files(bronze)) == [
        ("cut+off 1.csv", "the file ends inside a quoted value", TUESDAY)
    ]

    write_landing_csv(
        landing,
        "cut+off 1.csv",
        {"transaction_id": "T2"},
        {"transaction_id": "T3", "customer_name": '"whole"'},
    )
    with stopping_at(bronze, after_commit=False):
        ingest_new_files(spark, landing, bronze, WEDNESDAY)
    for _ in range(2):
        ingest_new_files(spark, landing, bronze, WEDNESDAY)
    loaded_rows = collect_rows(bronze.read(), "transaction_id", "loaded_at")
    assert loaded_rows == [("T1", MONDAY), ("T2", WEDNESDAY), ("T3", WEDNESDAY)]
    assert collect_rows(get_quarantined_files(bronze)) == []


def test_file_logged_by_uncommitted_run_is_retried(spark, landing, warehouse, tmp_path):
    write_landing_csv(landing, "first.csv", {})
    with stopping_at(warehouse.bronze, after_commit=False):
        ingest_new_files(spark, landing, warehouse.bronze, MONDAY)
    ingest_new_files(spark, tmp_path / "empty", warehouse.bronze, TUESDAY)
    ingest_new_files(spark, landing, warehouse.bronze, WEDNESDAY)
    assert collect_rows(warehouse.bronze.read(), "loaded_at") == [(WEDNESDAY,)]


def test_audit_detects_swapped_columns_and_field_count_mismatches(spark, landing):
    files = {
        "sound.csv": '﻿"A", b ,c\r\n1,"x,\ny",""","""\r\n\r\n,,\r\n2,5" pipe,7" pipe\r\n',
        "swapped.csv": "a,c,b\n1,2,3\n",
        "ragged.csv": 'a,b\n1\n"1,2,3"\n1,2,3,\n',
        "header_only.csv": "a,b,c\n",
        "cut off.csv": 'a,b,c\n1,2,3\n4,"five',
    }
    for name, content in files.items():
        (landing / name).write_bytes(content.encode())
    assert collect_rows(
        landing_file_audit(Delivery(spark, landing), THREE_FIELD_SCHEMA)
    ) == [
        ("cut off.csv", None, None, None, None, True, False),
        ("header_only.csv", 0, 0, 0, 0, False, True),
        ("ragged.csv", 3, 2, 1, 1, False, False),
        ("sound.csv", 3, 0, 0, 0, False, True),
        ("swapped.csv", 1, 0, 0, 2, False, False),
    ]
