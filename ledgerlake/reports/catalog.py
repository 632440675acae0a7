"""The 13 reports that the gold layer publishes as views."""

from ledgerlake.reports import credit, payments, performance, service

# Maps each report function to its gold input tables, in argument order. Each view is named after its function.
PUBLISHED_REPORTS = {
    payments.avg_transaction_amount: ("fact_transaction",),
    payments.payment_method_usage: ("fact_transaction",),
    payments.transaction_success_rate: ("fact_transaction",),
    payments.transaction_value_by_segment: ("fact_transaction", "dim_customer"),
    payments.mom_transaction_value: ("fact_transaction", "dim_date"),
    credit.estimated_interest_income: ("fact_loan",),
    credit.subprime_default_rate: ("fact_loan", "dim_customer", "dim_branch"),
    service.complaint_resolution_rate: ("fact_complaint", "dim_branch"),
    service.complaint_priority_distribution: ("fact_complaint", "dim_branch"),
    credit.top_customers_net_exposure: (
        "fact_loan",
        "fact_transaction",
        "dim_customer",
        "dim_branch",
    ),
    payments.monthly_transaction_view: ("fact_transaction",),
    performance.monthly_customer_performance: (
        "fact_transaction",
        "dim_customer",
        "dim_date",
    ),
    performance.monthly_branch_performance: (
        "fact_transaction",
        "dim_branch",
        "dim_date",
    ),
}
REPORT_NAMES = tuple(report.__name__ for report in PUBLISHED_REPORTS)
