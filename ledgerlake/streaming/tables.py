"""Streaming jobs that maintain silver, the transaction fact table and current customer state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.gold.current import RECENCY_COLUMNS
from ledgerlake.gold.star import fact_transaction
from ledgerlake.operators.latest import build_sort_key
from ledgerlake.plans.increments import merge_latest
from ledgerlake.schema import CUSTOMER_COLUMNS, TRANSACTION_SCHEMA
from ledgerlake.silver.clean import clean_banking
from ledgerlake.sources.warehouse import Table
from ledgerlake.streaming.runner import start


def append_silver(
    bronze_df: DataFrame, silver_table: Table, every: str | None = None
) -> StreamingQuery:
    """Clean bronze rows as they arrive and append them, instead of rebuilding silver."""
    cleaned_df = clean_banking(bronze_df)
    silver_table.touch(cleaned_df.schema)
    return start(
        cleaned_df,
        silver_table.checkpoint,
        lambda df, batch_id: silver_table.append(df, batch_id=batch_id),
        every=every,
    )


def upsert_transactions(
    silver_df: DataFrame, fact_table: Table, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each transaction into the fact table, even if versions arrive out of order."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        merge_latest(
            batch_df,
            fact_table,
            ["transaction_id"],
            ["loaded_at"],
            count=batch_df.count(),
        )

    fact_table.touch(TRANSACTION_SCHEMA)
    return start(
        fact_transaction(silver_df), fact_table.checkpoint, upsert_batch, every=every
    )


def track_customers(
    silver_df: DataFrame, customers_table: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain each customer's latest attributes, row count and last load time.

    The state holds one row per customer, and each batch upserts only the customers it contains.
    """
    key, *attributes = CUSTOMER_COLUMNS
    state_df = (
        silver_df.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(
            F.max(build_sort_key([*RECENCY_COLUMNS, *attributes])).alias("latest"),
            F.count("*").alias("row_count"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .select(
            key,
            *[f"latest.{name}" for name in attributes],
            "row_count",
            "last_loaded_at",
        )
    )

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        customers_table.append(updates_df, replacing=[key])

    customers_table.touch(state_df.schema)
    return start(state_df, customers_table.checkpoint, upsert_batch, "update", every)
