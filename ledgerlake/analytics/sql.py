"""DuckDB reference SQL for testing linked customer groups. Estimates and model scores have no exact reference."""

LINKED_CUSTOMER_GROUPS = """
    WITH RECURSIVE contacts AS (
        SELECT DISTINCT customer_id, unnest(['e' || customer_email, 'p' || customer_phone]) AS contact
        FROM silver_ledger WHERE customer_id IS NOT NULL
    ),
    links AS (SELECT DISTINCT a.customer_id, b.customer_id AS other FROM contacts a JOIN contacts b USING (contact)),
    reached AS (
        SELECT customer_id, customer_id AS other FROM contacts
        UNION
        SELECT reached.customer_id, links.other FROM reached JOIN links ON links.customer_id = reached.other
    )
    SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""
