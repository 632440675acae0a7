"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from ledgerlake.audits import queries as audits
from ledgerlake.gold import queries as gold
from ledgerlake.reports import queries as reports
from ledgerlake.silver import queries as silver
from ledgerlake.silver.clean import clean_banking
from ledgerlake.sources.extracts import bronze_ledger
from tests.support import public_functions

# These queries send at most one row per day, month, branch, ledger column or scan task to a single partition.
SINGLE_PARTITION_QUERIES = {
    "load_volume_watch",
    "mom_transaction_value",
    "mom_value_all_transactions",
    "branch_scorecard",
    "cleaning_loss_profile",
    "check_plausible_values",
}
# A global max shuffles only one partial aggregate row per task.
MAX_TIMESTAMP_LOOKUP_QUERIES = {
    "monthly_restatement",
    "complaint_resolution_time",
    "customer_retention",
    "loan_vintage_defaults",
}


@pytest.fixture
def plan(configure, capsys):
    """Return a function that captures a physical plan, with auto-broadcast disabled to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 5000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        query
        for module in (reports, audits, silver)
        for query in public_functions(module)
    ],
    ids=lambda query: query.__name__,
)
def test_avoids_python_udfs_cross_joins_and_unexpected_single_partitions(
    spark, plan, sample_extracts, query
):
    plan_text = plan(query(spark, sample_extracts))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan_text)
    assert (
        query.__name__ in SINGLE_PARTITION_QUERIES | MAX_TIMESTAMP_LOOKUP_QUERIES
        or "SinglePartition" not in plan_text
    )


def test_cleaning_needs_no_shuffle(spark, plan, sample_extracts):
    assert "Exchange" not in plan(clean_banking(bronze_ledger(spark, sample_extracts)))


@pytest.mark.parametrize(
    "query",
    [gold.customer_current, silver.deduplicate_transactions],
    ids=lambda q: q.__name__,
)
def test_deduplication_applies_partial_window_group_limit_before_shuffle(
    spark, plan, sample_extracts, query
):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .* 1, Partial",
        plan(query(spark, sample_extracts)),
    )


def test_report_uses_column_pruning_and_predicate_pushdown(
    spark, plan, sample_extracts
):
    plan_text = plan(reports.avg_transaction_amount(spark, sample_extracts))
    assert (
        "ReadSchema: struct<transaction_id:string,transaction_type:string,amount:decimal(18,2)>"
        in plan_text
    )
    assert "PushedFilters: [IsNotNull(transaction_id)]" in plan_text


def test_customer_and_loan_joins_do_not_force_broadcast(spark, plan, sample_extracts):
    queries = (
        reports.top_customers_net_exposure,
        reports.customer_overview,
        reports.customer_months_all_transactions,
    )
    for query in queries:
        assert "Broadcast" not in plan(query(spark, sample_extracts))


@pytest.mark.parametrize(
    "query, scans, exchanges",
    [(audits.fact_orphans, 2, 2), (reports.top_customers_net_exposure, 5, 16)],
)
def test_avoids_redundant_scans_and_shuffles(
    spark, plan, sample_extracts, query, scans, exchanges
):
    plan_text = plan(query(spark, sample_extracts))
    assert plan_text.count("FileScan") == scans
    assert plan_text.count("Exchange") <= exchanges
