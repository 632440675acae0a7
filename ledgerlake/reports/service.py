"""Complaint reports. Each complaint row is counted once per matching branch row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.measures import count_equal, count_percentage

PRIORITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")


def complaint_resolution_rate(complaints: DataFrame, branches: DataFrame) -> DataFrame:
    """Return the complaint resolution rate by branch name and category."""
    return (
        _count_complaints_by_branch(complaints, branches)
        .groupBy("branch_name", "complaint_category")
        .agg(*_resolution_metrics())
    )


def complaint_priority_distribution(
    complaints: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return complaint counts by branch name and priority, ignoring priorities not in ``PRIORITIES``."""
    return (
        _count_complaints_by_branch(complaints, branches)
        .groupBy("branch_name")
        .agg(*_priority_counts())
    )


def complaint_handling(complaints: DataFrame, branches: DataFrame) -> DataFrame:
    """Return resolution metrics and priority counts by branch and category, keeping same-named branches separate."""
    return (
        _count_complaints_by_branch(complaints, branches)
        .groupBy("branch_id", "branch_name", "complaint_category")
        .agg(*_resolution_metrics(), *_priority_counts())
    )


def complaint_resolution_time(
    fact_complaint: DataFrame,
    complaints: DataFrame,
    as_of: Column,
    target_days: int = 30,
) -> DataFrame:
    """Aggregate the days from each complaint's first record to its first resolved record, by category and priority.

    Two groups are counted in separate columns and excluded from the duration and rate metrics: complaints already
    resolved on their first day, whose duration is unknown, and open complaints still within target on ``as_of``.
    The denominator of ``within_target_rate`` is therefore ``timed_complaints`` plus ``open_overdue``.

    Statuses in ``fact_complaint`` are matched case-insensitively. ``complaints`` has one row per ID and
    provides the category and priority. Complaints with only null dates are excluded.
    """
    resolved_date = F.min(
        F.when(F.upper("complaint_status") == "RESOLVED", F.col("date_key"))
    )
    complaint_durations = (
        fact_complaint.filter(F.isnotnull("date_key"))
        .groupBy("complaint_id")
        .agg(
            F.datediff(resolved_date, F.min("date_key")).alias("days"),
            F.min("date_key").alias("first_day"),
        )
        .withColumn(
            "days_open", F.when(F.isnull("days"), F.datediff(as_of, "first_day"))
        )
    )
    duration = F.nullifzero("days")
    timed_count = F.count(duration)
    overdue_count = F.count_if(F.col("days_open") > target_days)
    return (
        complaint_durations.join(complaints, "complaint_id")
        .groupBy("complaint_category", "complaint_priority")
        .agg(
            F.count("*").alias("total_complaints"),
            F.count_if(F.col("days") == 0).alias("first_seen_resolved"),
            F.count_if(F.col("days_open") <= target_days).alias("open_within_target"),
            overdue_count.alias("open_overdue"),
            timed_count.alias("timed_complaints"),
            F.avg(duration).alias("average_days"),
            F.max(duration).alias("longest_days"),
            count_percentage(
                F.count_if(duration <= target_days), timed_count + overdue_count
            ).alias("within_target_rate"),
        )
    )


def _count_complaints_by_branch(
    complaints: DataFrame, branches: DataFrame
) -> DataFrame:
    counts = complaints.groupBy("branch_id", "complaint_category").agg(
        F.count("*").alias("complaints"),
        count_equal("complaint_status", "RESOLVED").alias("resolved"),
        *[
            count_equal("complaint_priority", priority).alias(priority)
            for priority in PRIORITIES
        ],
    )
    return counts.join(branches, "branch_id")


def _resolution_metrics() -> list[Column]:
    total_count = F.sum("complaints")
    resolved_count = F.sum("resolved")
    return [
        total_count.alias("total_complaints"),
        resolved_count.alias("resolved_complaints"),
        count_percentage(resolved_count, total_count).alias("resolution_rate"),
    ]


def _priority_counts() -> list[Column]:
    return [
        F.sum(priority).alias(f"{priority.lower()}_priority_complaints")
        for priority in PRIORITIES
    ]
