"""DuckDB reference SQL for testing the audit queries."""

from ledgerlake.functions.sql import count_if, month_start, over, percent
from ledgerlake.gold import sql as gold
from ledgerlake.plans.sql import MERGED_TRANSACTIONS
from ledgerlake.schema import TRANSACTION_COLUMNS, TRANSACTION_VALUE_COLUMNS

LOAD_AUDIT = f"""
    SELECT source_file_name, loaded_at, count(*) AS row_count, sum(amount) AS total_amount,
        min(transaction_date) AS first_transaction_date, max(transaction_date) AS last_transaction_date,
        {count_if("transaction_date::DATE + 2 <= loaded_at::DATE")} AS late_rows, {count_if("resent")} AS resent_rows
    FROM (
        SELECT *, EXISTS (
            FROM silver_ledger earlier
            WHERE earlier.transaction_id = s.transaction_id AND earlier.loaded_at < s.loaded_at
        ) AS resent
        FROM silver_ledger s
    )
    GROUP BY ALL
"""

_SAME = " AND ".join(
    f"t.{name} IS NOT DISTINCT FROM s.{name}"
    for name in TRANSACTION_COLUMNS
    if name != "loaded_at"
)
FACT_RECONCILIATION = over(
    f"""
    SELECT {month_start("if(t.transaction_id IS NULL, s.date_key, t.date_key)")} AS month_start,
        CASE WHEN s.transaction_id IS NULL THEN 'only_stored' WHEN t.transaction_id IS NULL THEN 'only_silver'
            WHEN {_SAME} THEN 'same' ELSE 'different' END AS outcome,
        count(*) AS transaction_count, coalesce(sum(t.amount), 0) AS stored_amount,
        coalesce(sum(s.amount), 0) AS silver_amount
    FROM stored_transactions t FULL JOIN ({gold.LATEST_VERSIONS}) s ON t.transaction_id = s.transaction_id GROUP BY ALL
    """,
    versions=gold.FACT_TRANSACTION,
)


def _monthly_branch_totals_sql(fact_relation: str) -> str:
    return f"""
        SELECT branch_id, {month_start("date_key")} AS month_start, count(*) AS n, sum(amount) AS v
        FROM {fact_relation} GROUP BY ALL
    """


MONTHLY_RESTATEMENT = over(
    """
    SELECT coalesce(b.branch_id, a.branch_id) AS branch_id, coalesce(b.month_start, a.month_start) AS month_start,
        coalesce(b.n, 0) AS count_before, coalesce(a.n, 0) AS count_after,
        coalesce(b.v, 0) AS amount_before, coalesce(a.v, 0) AS amount_after,
        amount_after - amount_before AS amount_change
    FROM reported b FULL JOIN restated a
        ON b.branch_id IS NOT DISTINCT FROM a.branch_id AND b.month_start IS NOT DISTINCT FROM a.month_start
    WHERE count_before <> count_after OR amount_before <> amount_after
    """,
    reported=_monthly_branch_totals_sql("stored_transactions"),
    restated=_monthly_branch_totals_sql(f"({MERGED_TRANSACTIONS})"),
)


def _key_conflicts_sql(dimension: str, rows: str) -> str:
    return f"""
        SELECT '{dimension}' AS dimension, {dimension}_id AS business_key, dimension_rows,
            count(transaction_id) AS transaction_count,
            (coalesce(sum(amount), 0) * (dimension_rows - 1))::DECIMAL(38, 2) AS overcounted_amount
        FROM (SELECT {dimension}_id, count(*) AS dimension_rows FROM ({rows}) GROUP BY ALL HAVING count(*) > 1)
        LEFT JOIN ({gold.FACT_TRANSACTION}) USING ({dimension}_id) GROUP BY {dimension}_id, dimension_rows
    """


DIMENSION_KEY_CONFLICTS = f"""
    {_key_conflicts_sql("customer", gold.DIM_CUSTOMER)} UNION ALL {_key_conflicts_sql("branch", gold.DIM_BRANCH)}
"""

OWNERSHIP_CONFLICTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name} AS business_key, count(DISTINCT customer_id) AS customer_count,
        min(customer_id) AS first_customer_id, max(customer_id) AS last_customer_id
    FROM silver_ledger WHERE {name} IS NOT NULL GROUP BY {name} HAVING customer_count > 1
    """ for name in ("account_id", "credit_card_id", "loan_id", "complaint_id"))

HISTORY_INTEGRITY = f"""
    SELECT *, (open_versions, gap_count, overlap_count) = (1, 0, 0) AS is_sound FROM (
        SELECT h.customer_id, count(*) AS version_count, {count_if("h.valid_to IS NULL")} AS open_versions,
            {count_if("h.valid_to < successor.valid_from")} AS gap_count,
            {count_if("coalesce(h.valid_to, 'infinity') > successor.valid_from")} AS overlap_count
        FROM customer_history h ASOF LEFT JOIN customer_history successor
            ON h.customer_id = successor.customer_id AND h.valid_from < successor.valid_from
        GROUP BY ALL
    )
"""


def _orphan_keys_sql(column: str, parent_sql: str) -> str:
    return f"""
        SELECT '{column}' AS column_name, count(*) AS referring_rows,
            count(DISTINCT {column}) FILTER (WHERE lost) AS missing_keys, {count_if("lost")} AS orphan_rows,
            coalesce(sum(amount) FILTER (WHERE lost), 0) AS orphan_amount
        FROM (
            SELECT *, NOT EXISTS (FROM ({parent_sql}) p WHERE p.{column} = t.{column}) AS lost
            FROM (SELECT * REPLACE (date_key::DATE AS date_key) FROM stored_transactions) t WHERE {column} IS NOT NULL
        )
        HAVING count(*) > 0
    """


_PARENTS = {
    "customer_id": gold.DIM_CUSTOMER,
    "branch_id": gold.DIM_BRANCH,
    "loan_id": gold.FACT_LOAN,
    "date_key": gold.DIM_DATE,
}
FACT_ORPHANS = " UNION ALL ".join(
    _orphan_keys_sql(column, parent_sql) for column, parent_sql in _PARENTS.items()
)

MONTHLY_REPORT_COVERAGE = f"""
    SELECT {month_start("t.date_key")} AS month_start, count(*) AS transaction_count,
        coalesce(sum(amount), 0) AS total_amount, count(d.date_key) AS reported_count,
        coalesce(sum(amount) FILTER (WHERE d.date_key IS NOT NULL), 0) AS reported_amount,
        {percent("count(d.date_key)", "count(*)")} AS reported_pct
    FROM ({gold.FACT_TRANSACTION}) t LEFT JOIN ({gold.DIM_DATE}) d ON t.date_key = d.date_key GROUP BY ALL
"""

LOAD_VOLUME_WATCH = over(
    """
    SELECT *,
        CASE WHEN row_count = 0 THEN 'missing' WHEN (row_count - usual_rows) / usual_rows < -0.35 THEN 'low'
            WHEN (row_count - usual_rows) / usual_rows > 0.35 THEN 'high' ELSE 'usual' END AS volume
    FROM (
        SELECT *, (
            SELECT avg(row_count) FROM loads WHERE loads.load_day BETWEEN days.load_day - 14 AND days.load_day - 1
        ) AS usual_rows
        FROM days
    )
    """,
    loads="SELECT loaded_at::DATE AS load_day, count(*) AS row_count FROM silver_ledger GROUP BY ALL",
    calendar="""
        SELECT unnest(generate_series(min(load_day), greatest(max(load_day), max(today)), INTERVAL 1 DAY))::DATE
            AS load_day
        FROM (SELECT *, make_timestamp(epoch_us(now()))::DATE AS today FROM loads)
    """,
    days="SELECT load_day, coalesce(row_count, 0) AS row_count FROM calendar LEFT JOIN loads USING (load_day)",
)

_IN_TIME = ", ".join(
    f"{percent(count_if(f'delay <= {n}'), 'count(*)')} AS by_day_{n}_pct"
    for n in (1, 7, 30)
)
LATE_ARRIVAL_PROFILE = f"""
    SELECT month_start, count(*) AS transaction_count, {_IN_TIME}, max(delay)::INT AS longest_delay_days
    FROM (
        SELECT {month_start("min(date_key)")} AS month_start, min(loaded_at)::DATE - min(date_key)::DATE AS delay
        FROM ({gold.FACT_TRANSACTION}) WHERE date_key IS NOT NULL GROUP BY transaction_id
    )
    GROUP BY ALL
"""

CORRECTION_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS resent_transactions, {count_if("n > 1")} AS corrected_transactions,
        {percent(count_if("n > 1"), "count(*)")} AS corrected_pct
    FROM (
        SELECT count(DISTINCT [{name}]) AS n FROM ({gold.FACT_TRANSACTION}) GROUP BY transaction_id HAVING count(*) > 1
    )
    HAVING count(*) > 0
    """ for name in TRANSACTION_VALUE_COLUMNS)
