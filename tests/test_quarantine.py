"""Tests for splitting bronze into valid, unique rows that load directly to silver and quarantine candidates."""

import pytest

from ledgerlake.silver.quarantine import (
    accepted_rows,
    invalid_or_duplicate_rows,
    rejected_rows,
    duplicate_ids,
    unique_valid_rows,
)
from ledgerlake.sources.extracts import bronze_ledger
from ledgerlake.sources.scratch import Scratch
from tests.support import collect_rows


@pytest.fixture(scope="module")
def bronze(spark, messy_extracts, sample_extracts):
    return bronze_ledger(spark, messy_extracts).unionByName(
        bronze_ledger(spark, sample_extracts)
    )


@pytest.fixture(scope="module")
def resent(spark, bronze):
    return Scratch(spark, "test").keep(duplicate_ids(bronze))


def test_unique_valid_rows_are_neither_shuffled_nor_sorted(bronze, resent):
    plan = (
        unique_valid_rows(bronze, resent)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "hashpartitioning" not in plan and "Sort" not in plan


def test_split_preserves_results_with_auto_broadcast_disabled(
    spark, configure, bronze, resent
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    candidates_df = Scratch(spark, "test").keep(
        invalid_or_duplicate_rows(bronze, resent)
    )
    assert 0 < candidates_df.count() < bronze.count() / 2
    assert collect_rows(
        unique_valid_rows(bronze, resent).union(accepted_rows(candidates_df))
    ) == collect_rows(accepted_rows(bronze))
    assert collect_rows(rejected_rows(candidates_df)) == collect_rows(
        rejected_rows(bronze)
    )
