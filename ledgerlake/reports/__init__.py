"""Reports on payments, credit risk, customer service and performance.

Each report is a function of the gold tables it reads. Facts are pre-aggregated by key before joining a dimension,
so a high-volume customer contributes only a few rows to a join. Amounts are summed across currencies and statuses.
"""
