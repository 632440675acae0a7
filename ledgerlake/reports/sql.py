"""DuckDB reference queries for testing the reports. Joins run at row level, before any aggregation."""

from ledgerlake.functions.sql import (
    order_desc_nulls_first,
    count_if,
    month_start,
    over,
    percent,
)
from ledgerlake.gold import sql as gold
from ledgerlake.silver.sql import DEDUPLICATED_LEDGER

_PAYMENTS = f"({gold.FACT_TRANSACTION})"
_AT_MIDNIGHT = f"(FROM {_PAYMENTS} WHERE date_key = date_trunc('day', date_key))"
_DATED = f"(FROM {_PAYMENTS} WHERE date_key IS NOT NULL)"
_CUSTOMER_ROWS = f"({gold.DIM_CUSTOMER})"
_CUSTOMERS = f"({gold.CUSTOMER_CURRENT})"
_BRANCH_ROWS = f"({gold.DIM_BRANCH})"
_BRANCHES = f"({gold.BRANCH_CURRENT})"
_LOAN_ROWS = f"({gold.FACT_LOAN})"
_LOANS = f"({gold.LOAN_CURRENT})"
_COMPLAINT_ROWS = f"({gold.FACT_COMPLAINT})"
_COMPLAINTS = f"({gold.COMPLAINT_CURRENT})"

_SUCCESSES = count_if("transaction_status = 'SUCCESS'")
_DEFAULTS = count_if("loan_status = 'DEFAULT'")
_RESOLVED = count_if("complaint_status = 'RESOLVED'")
_FRAUDS = count_if("is_flagged_fraud")
_LIVE = "loan_status IN ('OPEN', 'RESTRUCTURED')"
_YEAR = "year(date_key)::INT AS transaction_year"
_MONTH = "month(date_key)::INT AS transaction_month"
_REPAID = f"""coalesce((
    SELECT sum(amount) FROM {_PAYMENTS} p WHERE p.loan_id = l.loan_id AND transaction_type = 'REPAYMENT'), 0)"""


def _percent_of_rows(count: str) -> str:
    return percent(count, "count(*)")


def _growth_pct(current: str, previous: str) -> str:
    return percent(f"{current} - {previous}", previous)


def _rank(partition_by: str, amount: str) -> str:
    return f"(rank() OVER (PARTITION BY {partition_by} ORDER BY {order_desc_nulls_first(amount)}))::INT"


def _segment_value(customers: str) -> str:
    return f"""
        SELECT customer_segment, count(*) AS transaction_count, sum(amount) AS total_transaction_value,
            avg(amount) AS average_transaction_value
        FROM {_PAYMENTS} JOIN {customers} USING (customer_id) GROUP BY ALL
    """


def _month_over_month(transactions: str, period_columns: str) -> str:
    return f"""
        SELECT {period_columns}, total_transaction_value,
            lag(total_transaction_value) OVER (ORDER BY transaction_year, transaction_month) AS previous_month_value,
            {_growth_pct("total_transaction_value", "previous_month_value")} AS mom_growth_percentage
        FROM (SELECT {_YEAR}, {_MONTH}, sum(amount) AS total_transaction_value FROM {transactions} GROUP BY ALL)
    """


def _transaction_type_metrics(group_by: str) -> str:
    return f"""
        SELECT {group_by}, count(*) AS total_transactions, sum(amount) AS total_transaction_amount,
            avg(amount) AS average_amount, {_SUCCESSES} AS successful_transaction_count,
            {count_if("transaction_status = 'FAILED'")} AS failed_transaction_count,
            {_FRAUDS} AS fraud_transaction_count,
            sum(if(is_flagged_fraud, amount, 0)) AS fraud_amount, {_percent_of_rows(_SUCCESSES)} AS success_rate
        FROM {_PAYMENTS} GROUP BY ALL
    """


def _interest_income(loans: str) -> str:
    return f"""
        SELECT loan_type, count(*) AS loan_count, sum(loan_amount) AS total_loan_exposure,
            avg(interest_rate) AS average_interest_rate, avg(tenure_months::DOUBLE) AS average_tenure_months,
            sum(loan_amount::DOUBLE * interest_rate * tenure_months / 12) AS estimated_interest
        FROM {loans} GROUP BY ALL
    """


def _subprime_defaults(group_by: str, loans: str, customers: str, branches: str) -> str:
    return f"""
        SELECT {group_by}, loan_type, count(*) AS total_subprime_loans, {_DEFAULTS} AS defaulted_loans,
            {_percent_of_rows(_DEFAULTS)} AS default_rate
        FROM {loans} JOIN {customers} USING (customer_id) JOIN {branches} USING (branch_id)
        WHERE credit_score < 650 AND date_key BETWEEN '2026-04-01' AND '2026-06-30' GROUP BY ALL
    """


def _customer_monthly_metrics(transactions: str, customers: str) -> str:
    amount = "current_month_transaction_amount"
    return f"""
        SELECT *, lag({amount}) OVER in_order AS previous_month_transaction_amount,
            lead({amount}) OVER in_order AS next_month_transaction_amount,
            {_growth_pct(amount, "previous_month_transaction_amount")} AS mom_growth_pct,
            {_rank("customer_segment, transaction_year, transaction_month", amount)} AS customer_rank
        FROM (
            SELECT customer_id, {_MONTH}, {_YEAR}, customer_name, customer_segment, sum(amount) AS {amount}
            FROM {transactions} JOIN {customers} USING (customer_id) GROUP BY ALL
        )
        WINDOW in_order AS (PARTITION BY customer_id
            ORDER BY transaction_year, transaction_month, customer_name NULLS LAST, customer_segment NULLS LAST)
    """


def _branch_monthly_metrics(transactions: str, branches: str) -> str:
    amount = "total_transaction_amount"
    return f"""
        SELECT *, lag({amount}) OVER in_order AS previous_month_amount,
            {_growth_pct(amount, "previous_month_amount")} AS mom_growth_pct,
            {_rank("transaction_year, transaction_month", amount)} AS branch_rank
        FROM (
            SELECT branch_id, branch_name, {_MONTH}, {_YEAR}, count(*) AS transaction_count, sum(amount) AS {amount}
            FROM {transactions} JOIN {branches} USING (branch_id) GROUP BY ALL
        )
        WINDOW in_order AS (PARTITION BY branch_id ORDER BY transaction_year, transaction_month, branch_name NULLS LAST)
    """


_RESOLUTION = f"count(*) AS total_complaints, {_RESOLVED} AS resolved_complaints, {_percent_of_rows(_RESOLVED)} AS resolution_rate"
_PRIORITY_MIX = ", ".join(
    count_if(f"complaint_priority = '{priority.upper()}'")
    + f" AS {priority}_priority_complaints"
    for priority in ("critical", "high", "medium", "low")
)

AVG_TRANSACTION_AMOUNT = f"SELECT transaction_type, avg(amount) AS average_transaction_amount FROM {_PAYMENTS} GROUP BY ALL"
PAYMENT_METHOD_USAGE = f"SELECT payment_method, count(*) AS transaction_count FROM {_PAYMENTS} GROUP BY ALL ORDER BY 2 DESC"
TRANSACTION_SUCCESS_RATE = f"""
    SELECT payment_channel, count(*) AS total_transactions, {_SUCCESSES} AS successful_transactions,
        {_percent_of_rows(_SUCCESSES)} AS success_rate
    FROM {_PAYMENTS} GROUP BY ALL
"""
TRANSACTION_VALUE_BY_SEGMENT = _segment_value(_CUSTOMER_ROWS)
SEGMENT_VALUE_CURRENT = _segment_value(_CUSTOMERS)
MOM_TRANSACTION_VALUE = _month_over_month(_AT_MIDNIGHT, "transaction_month")
MOM_VALUE_ALL_TRANSACTIONS = _month_over_month(
    _DATED, "transaction_year, transaction_month"
)
MONTHLY_TRANSACTION_VIEW = _transaction_type_metrics("transaction_type")
MONTHLY_TRANSACTIONS_BY_TYPE = _transaction_type_metrics(
    f"{month_start('date_key')} AS month_start, transaction_type"
)
ESTIMATED_INTEREST_INCOME = _interest_income(_LOAN_ROWS)
INTEREST_INCOME_PER_LOAN = _interest_income(_LOANS)
SUBPRIME_DEFAULT_RATE = _subprime_defaults(
    "branch_name", _LOAN_ROWS, _CUSTOMER_ROWS, _BRANCH_ROWS
)
SUBPRIME_DEFAULT_PER_LOAN = over(
    _subprime_defaults("branch_id, branch_name", "quarter_end", _CUSTOMERS, _BRANCHES),
    in_quarter="FROM silver_ledger WHERE year(transaction_date) = 2026 AND quarter(transaction_date) = 2",
    quarter_end=over(gold.LOAN_CURRENT, silver_ledger="FROM in_quarter"),
)
MONTHLY_CUSTOMER_PERFORMANCE = _customer_monthly_metrics(_AT_MIDNIGHT, _CUSTOMER_ROWS)
CUSTOMER_MONTHS_ALL_TRANSACTIONS = _customer_monthly_metrics(_DATED, _CUSTOMERS)
MONTHLY_BRANCH_PERFORMANCE = _branch_monthly_metrics(_AT_MIDNIGHT, _BRANCH_ROWS)
BRANCH_MONTHS_ALL_TRANSACTIONS = _branch_monthly_metrics(_DATED, _BRANCHES)

COMPLAINT_RESOLUTION_RATE = f"""
    SELECT branch_name, complaint_category, {_RESOLUTION}
    FROM {_COMPLAINT_ROWS} JOIN {_BRANCH_ROWS} USING (branch_id) GROUP BY ALL
"""
COMPLAINT_PRIORITY_DISTRIBUTION = f"""
    SELECT branch_name, {_PRIORITY_MIX} FROM {_COMPLAINT_ROWS} JOIN {_BRANCH_ROWS} USING (branch_id) GROUP BY ALL
"""
COMPLAINT_HANDLING_PER_COMPLAINT = f"""
    SELECT branch_id, branch_name, complaint_category, {_RESOLUTION}, {_PRIORITY_MIX}
    FROM {_COMPLAINTS} JOIN {_BRANCHES} USING (branch_id) GROUP BY ALL
"""

TOP_CUSTOMERS_NET_EXPOSURE = f"""
    SELECT *, {_rank("branch_name", "net_loan_exposure")} AS rank_in_branch
    FROM (
        SELECT branch_name, customer_id, customer_name, loan_type, loan_amount, total_repayments,
            loan_amount - total_repayments AS net_loan_exposure
        FROM (SELECT *, {_REPAID} AS total_repayments FROM {_LOAN_ROWS} l WHERE {_LIVE})
        JOIN {_CUSTOMER_ROWS} USING (customer_id) JOIN {_BRANCH_ROWS} USING (branch_id)
    )
    QUALIFY rank_in_branch <= 5
"""
TOP_BORROWERS_BY_BRANCH = f"""
    SELECT *, {_rank("branch_id", "net_loan_exposure")} AS rank_in_branch
    FROM (
        SELECT branch_id, branch_name, customer_id, customer_name, count(*) AS loan_count,
            sum(loan_amount) AS total_loan_amount, sum(repaid) AS total_repayments,
            sum(loan_amount) - sum(repaid) AS net_loan_exposure
        FROM (SELECT *, {_REPAID} AS repaid FROM {_LOANS} l WHERE {_LIVE} AND loan_amount IS NOT NULL)
        JOIN {_CUSTOMERS} USING (customer_id) JOIN {_BRANCHES} USING (branch_id) GROUP BY ALL
    )
    QUALIFY rank_in_branch <= 5
"""
FRAUD_TOP_MERCHANTS = f"""
    SELECT *, {_rank("merchant_category", "fraud_amount")} AS rank_in_category
    FROM (
        SELECT merchant_category, merchant_name, count(*) AS transaction_count, {_FRAUDS} AS fraud_transaction_count,
            coalesce(sum(amount) FILTER (WHERE is_flagged_fraud), 0) AS fraud_amount, {_percent_of_rows(_FRAUDS)} AS fraud_rate
        FROM silver_ledger WHERE transaction_id IS NOT NULL AND merchant_name IS NOT NULL
        GROUP BY ALL HAVING bool_or(is_flagged_fraud)
    )
    QUALIFY rank_in_category <= 5
"""

SEGMENT_VALUE_POINT_IN_TIME = f"""
    SELECT valid_from IS NOT NULL AS in_history, customer_segment, kyc_status,
        count(*) AS transaction_count, sum(amount) AS total_transaction_value
    FROM (
        SELECT amount, h.* FROM (SELECT *, row_number() OVER () AS payment FROM {_PAYMENTS}) p
        LEFT JOIN customer_history h
            ON h.customer_id = p.customer_id AND valid_from <= date_key AND date_key < coalesce(valid_to, 'infinity')
        QUALIFY row_number() OVER (PARTITION BY payment ORDER BY valid_from DESC) = 1
    )
    GROUP BY ALL
"""
SEGMENT_MIGRATION = """
    SELECT year(valid_from)::INT AS year, quarter(valid_from)::INT AS quarter, earlier.segment AS from_segment,
        customer_segment AS to_segment, count(*) AS move_count,
        avg(credit_score - earlier.score) AS average_score_change
    FROM (
        SELECT *, lag({'segment': customer_segment, 'score': credit_score, 'since': valid_from})
            OVER (PARTITION BY customer_id ORDER BY valid_from) AS earlier
        FROM customer_history
    )
    WHERE earlier.since IS NOT NULL AND earlier.segment IS DISTINCT FROM customer_segment GROUP BY ALL
"""

CUSTOMER_OVERVIEW = f"""
    SELECT customer_id, customer_name, customer_segment, credit_score, p.*, l.*, x.*
    FROM {_CUSTOMERS} c,
        (SELECT count(*) AS transaction_count, coalesce(sum(amount), 0) AS total_amount,
            {_FRAUDS} AS fraud_transaction_count, max(date_key) AS last_transaction_date
        FROM {_PAYMENTS} own WHERE own.customer_id = c.customer_id) p,
        (SELECT count(*) AS live_loan_count, coalesce(sum(loan_amount), 0) AS live_loan_amount
        FROM {_LOANS} own WHERE own.customer_id = c.customer_id AND {_LIVE}) l,
        (SELECT count(*) AS complaint_count,
            {count_if("complaint_status IS DISTINCT FROM 'RESOLVED'")} AS unresolved_complaints
        FROM {_COMPLAINTS} own WHERE own.customer_id = c.customer_id) x
"""
BRANCH_SCORECARD = f"""
    SELECT *, {_rank("true", "total_amount")} AS value_rank
    FROM {_BRANCHES} b,
        (SELECT count(*) AS transaction_count, coalesce(sum(amount), 0) AS total_amount,
            {_percent_of_rows(_SUCCESSES)} AS success_rate
        FROM {_PAYMENTS} own WHERE own.branch_id = b.branch_id),
        (SELECT count(*) AS loan_count, {_percent_of_rows(_DEFAULTS)} AS default_rate
        FROM {_LOANS} own WHERE own.branch_id = b.branch_id),
        (SELECT count(*) AS complaint_count, {_percent_of_rows(_RESOLVED)} AS resolution_rate
        FROM {_COMPLAINTS} own WHERE own.branch_id = b.branch_id)
"""
CALENDAR_DAILY_ACTIVITY = f"""
    SELECT d AS date_key, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day, quarter(d)::INT AS quarter,
        strftime(d, '%a') AS day_name, strftime(d, '%b') AS month_name,
        count(transaction_id) AS transaction_count, coalesce(sum(amount), 0) AS total_amount
    FROM (SELECT DATE '2020-01-01' + n::INT AS d FROM range(3650) days(n))
    LEFT JOIN {_PAYMENTS} p ON p.date_key::DATE = d GROUP BY d
"""
DAILY_CHANNEL_SUCCESS = f"""
    SELECT date_key::DATE AS transaction_day, payment_channel, count(*) AS total_transactions,
        {_SUCCESSES} AS successful_transactions, {_FRAUDS} AS fraud_transaction_count, sum(amount) AS total_amount,
        {_percent_of_rows(_SUCCESSES)} AS success_rate
    FROM {_DATED} GROUP BY ALL
"""

LOAN_STATUS_TRANSITIONS = over(
    """
    SELECT later.month_start, later.loan_type, earlier.status AS from_status, later.status AS to_status,
        count(*) AS loan_count, sum(later.loan_amount) AS total_loan_amount
    FROM states later ASOF JOIN states earlier
        ON later.loan_id = earlier.loan_id AND later.month_start > earlier.month_start
    GROUP BY ALL
    """,
    states=f"""
        SELECT loan_id, {month_start("transaction_date")} AS month_start, loan_type, loan_amount,
            upper(loan_status) AS status
        FROM silver_ledger WHERE loan_id IS NOT NULL AND transaction_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY loan_id, month_start ORDER BY {order_desc_nulls_first(
            "transaction_date", "transaction_id", "loaded_at", "customer_id", "branch_id", "loan_type", "loan_amount",
            "interest_rate", "tenure_months", "status")}) = 1
    """,
)


def _month_spine(key: str) -> str:
    """Return SQL for a month spine per ``key``. Requires a relation named ``entries``."""
    months = "generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)"
    return f"SELECT {key}, unnest({months})::DATE AS month_start FROM entries GROUP BY {key}"


ACCOUNT_MONTH_END_BALANCE = over(
    """
    SELECT m.*, if(c.month_start = m.month_start, row_count, 0) AS row_count, closing_balance,
        closing_balance - lag(closing_balance) OVER (PARTITION BY m.account_id ORDER BY m.month_start) AS balance_change
    FROM months m ASOF JOIN closings c ON m.account_id = c.account_id AND m.month_start >= c.month_start
    """,
    entries=f"""
        SELECT *, {month_start("transaction_date")} AS month_start FROM silver_ledger
        WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL AND running_balance IS NOT NULL
    """,
    months=_month_spine("account_id"),
    closings=f"""
        SELECT account_id, month_start, count(*) AS row_count, first(running_balance ORDER BY
            {order_desc_nulls_first("transaction_date", "transaction_id", "loaded_at", "running_balance")}) AS closing_balance
        FROM entries GROUP BY ALL
    """,
)

# Uses integer cents, with the rate in basis points. Valid as long as no balance overflows.
_INTEREST = "sign(closing * rate) * ((abs(closing * rate) + 60000) // 120000)"
LOAN_BALANCE_ROLLFORWARD = over(
    f"""
    WITH RECURSIVE rolled AS (
        SELECT loan_id, rate, (first_month - INTERVAL 1 MONTH)::DATE AS month_start, NULL::HUGEINT AS opening,
            NULL::HUGEINT AS earned, NULL::HUGEINT AS repaid, principal AS closing
        FROM terms
        UNION ALL
        SELECT r.loan_id, rate, s.month_start, closing, {_INTEREST}, s.repaid,
            greatest(closing + {_INTEREST} - s.repaid, 0)
        FROM rolled r JOIN schedule s ON s.loan_id = r.loan_id AND s.month_start = r.month_start + INTERVAL 1 MONTH
    )
    SELECT loan_id, month_start, opening::DECIMAL(28, 0) * 0.01 AS opening_balance,
        earned::DECIMAL(28, 0) * 0.01 AS interest,
        repaid::DECIMAL(28, 0) * 0.01 AS repayments, closing::DECIMAL(28, 0) * 0.01 AS closing_balance
    FROM rolled WHERE opening IS NOT NULL
    """,
    entries=f"""
        SELECT *, {month_start("transaction_date")} AS month_start FROM silver_ledger
        WHERE loan_id IS NOT NULL AND transaction_date IS NOT NULL
    """,
    schedule=f"""
        SELECT loan_id, month_start, (100 * coalesce(
            sum(amount) FILTER (WHERE transaction_type = 'REPAYMENT' AND transaction_id IS NOT NULL), 0))::HUGEINT
                AS repaid
        FROM ({_month_spine("loan_id")}) LEFT JOIN entries USING (loan_id, month_start) GROUP BY ALL
    """,
    terms=f"""
        SELECT loan_id, (loan_amount::DECIMAL(28, 2) * 100)::HUGEINT AS principal,
            (interest_rate::DECIMAL(18, 4) * 10000)::HUGEINT AS rate, min(month_start) AS first_month
        FROM {_LOANS} l JOIN schedule USING (loan_id)
        WHERE loan_amount IS NOT NULL AND interest_rate IS NOT NULL GROUP BY ALL
    """,
)

SETTLED_VALUE_BY_CURRENCY = f"""
    SELECT *, lag(settled_amount) OVER (PARTITION BY currency ORDER BY month_start) AS previous_month_amount,
        {_growth_pct("settled_amount", "previous_month_amount")} AS mom_growth_pct
    FROM (
        SELECT currency, {month_start("transaction_date")} AS month_start, count(*) AS transaction_count,
            coalesce(sum(amount), 0) AS settled_amount
        FROM ({DEDUPLICATED_LEDGER})
        WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL AND transaction_status = 'SUCCESS'
        GROUP BY ALL
    )
"""
_LAST_DAY = "(SELECT max(transaction_date)::DATE FROM silver_ledger)"
COMPLAINT_RESOLUTION_TIME = over(
    f"""
    SELECT complaint_category, complaint_priority, count(*) AS total_complaints,
        {count_if("took = 0")} AS first_seen_resolved, {count_if("took IS NULL AND age <= 30")} AS open_within_target,
        {count_if("took IS NULL AND age > 30")} AS open_overdue, {count_if("took > 0")} AS timed_complaints,
        avg(nullif(took, 0)) AS average_days, max(nullif(took, 0))::INT AS longest_days,
        {percent(count_if("took BETWEEN 1 AND 30"), "timed_complaints + open_overdue")} AS within_target_rate
    FROM {_COMPLAINTS} JOIN spans USING (complaint_id) GROUP BY complaint_category, complaint_priority
    """,
    spans=f"""
        SELECT complaint_id, min(date_key) FILTER (WHERE upper(complaint_status) = 'RESOLVED') - min(date_key) AS took,
            {_LAST_DAY} - min(date_key) AS age
        FROM {_COMPLAINT_ROWS} GROUP BY complaint_id HAVING count(date_key) > 0
    """,
)
CUSTOMER_RETENTION = over(
    f"""
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since_first,
        count(DISTINCT customer_id) AS active_customers, max(members) AS cohort_size,
        {percent("count(DISTINCT customer_id)", "max(members)")} AS retention_rate
    FROM cohorts LEFT JOIN visits USING (cohort_month, month) GROUP BY ALL
    """,
    arrivals=f"""
        SELECT customer_id, {month_start("min(date_key)")} AS cohort_month FROM {_DATED}
        WHERE customer_id IS NOT NULL GROUP BY ALL
    """,
    visits=f"SELECT *, {month_start('date_key')} AS month FROM {_DATED} JOIN arrivals USING (customer_id)",
    cohorts=f"""
        SELECT *, unnest(generate_series(cohort_month, (SELECT max(date_key) FROM {_DATED}), INTERVAL 1 MONTH))::DATE
            AS month
        FROM (SELECT cohort_month, count(*) AS members FROM arrivals GROUP BY ALL)
    """,
)
LOAN_VINTAGE_DEFAULTS = over(
    f"""
    SELECT vintage_start, months_on_book, {count_if("sound")} AS loan_count,
        {count_if("NOT sound")} AS first_seen_in_default, {count_if("sound AND age = months_on_book")} AS new_defaults,
        {count_if("sound AND age <= months_on_book")} AS defaulted_loans,
        {percent("defaulted_loans", "loan_count")} AS default_rate
    FROM ages JOIN loans USING (vintage_start) GROUP BY vintage_start, months_on_book
    """,
    sightings=f"""
        SELECT min(date_key) AS seen, min(date_key) FILTER (WHERE upper(loan_status) = 'DEFAULT') AS failed
        FROM {_LOAN_ROWS} WHERE date_key IS NOT NULL GROUP BY loan_id
    """,
    loans="""
        SELECT date_trunc('quarter', seen)::DATE AS vintage_start, seen, failed IS DISTINCT FROM seen AS sound,
            date_diff('month', seen, failed) AS age
        FROM sightings
    """,
    ages=f"""
        SELECT DISTINCT vintage_start,
            unnest(generate_series(0, date_diff('month', seen, {_LAST_DAY})))::INT AS months_on_book
        FROM loans
    """,
)

_LOOKING_BACK = ", ".join(
    f"""count(*) OVER (PARTITION BY customer_id {frame}) AS count_{period},
        coalesce(sum(amount) OVER (PARTITION BY customer_id, currency {frame}), 0) AS amount_{period}"""
    for period, hours in (("24h", 24), ("30d", 720))
    for frame in [
        f"ORDER BY epoch_us(transaction_date) RANGE BETWEEN {hours * 3600 * 10**6} PRECEDING AND 1 PRECEDING"
    ]
)
TRANSACTION_VELOCITY = f"""
    SELECT transaction_id, customer_id, transaction_date, currency, amount,
        max(transaction_date) OVER (PARTITION BY customer_id ORDER BY epoch_us(transaction_date)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_transaction_date,
        {_LOOKING_BACK}
    FROM ({DEDUPLICATED_LEDGER})
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND transaction_date IS NOT NULL
"""
CARD_LIMIT_USAGE = over(
    f"""
    SELECT *, if(credit_limit > 0, {percent("charged_amount", "credit_limit::DECIMAL(28, 2)")}, NULL) AS limit_used_pct
    FROM states JOIN figures USING (credit_card_id, month_start)
    """,
    uses=f"""
        SELECT *, {month_start("transaction_date")} AS month_start FROM ({DEDUPLICATED_LEDGER})
        WHERE transaction_id IS NOT NULL AND credit_card_id IS NOT NULL AND transaction_date IS NOT NULL
    """,
    states="""
        SELECT DISTINCT ON (credit_card_id, month_start)
            credit_card_id, month_start, customer_id, card_type, card_status, credit_limit
        FROM uses ORDER BY transaction_date DESC, transaction_id DESC
    """,
    figures=f"""
        SELECT credit_card_id, month_start, {_SUCCESSES} AS charge_count,
            {count_if("transaction_status = 'DECLINED'")} AS declined_count,
            coalesce(sum(amount) FILTER (WHERE transaction_status = 'SUCCESS'), 0) AS charged_amount
        FROM uses GROUP BY ALL
    """,
)


def with_fact_source(sql: str, fact_table: str) -> str:
    """Rewrite a published report's SQL to read transactions from ``fact_table``; other inputs still use silver."""
    date_matched_transactions = f"(FROM {fact_table} WHERE date_key IN (SELECT date_key FROM ({gold.DIM_DATE})))"
    return sql.replace(_AT_MIDNIGHT, date_matched_transactions).replace(
        _PAYMENTS, f"(FROM {fact_table})"
    )
