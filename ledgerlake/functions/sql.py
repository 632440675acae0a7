"""Pieces of DuckDB SQL shared by the ``sql`` modules.

Those modules state each query's result a second time, in plain SQL over the extracts and with no
regard for scale. The tests compare the two; no job runs the SQL.
"""


def percent(part: str, whole: str) -> str:
    """``100 * part / whole`` to two places, half away from zero, in whole-number arithmetic."""
    top = f"CAST(({part}) * 100 AS HUGEINT)"
    bottom = f"nullif(CAST(({whole}) * 100 AS HUGEINT), 0)"
    hundredths = f"sign({top}) * sign({bottom}) * ((20000 * abs({top}) + abs({bottom})) // (2 * abs({bottom})))"
    return f"CAST({hundredths} AS DECIMAL(28, 0)) * 0.01"


def count_if(condition: str) -> str:
    """The number of rows that meet a condition, never null."""
    return f"count(*) FILTER (WHERE {condition})"


def month_start(time: str) -> str:
    """The first day of the month."""
    return f"CAST(date_trunc('month', {time}) AS DATE)"


def order_desc_nulls_first(*columns: str) -> str:
    """A descending order with null highest."""
    return ", ".join(f"{name} DESC NULLS FIRST" for name in columns)


def over(sql: str, **relations: str) -> str:
    """``sql`` with the named relations defined for it; they may stand in for an extract."""
    definitions = ",\n".join(
        f"{name} AS ({definition})" for name, definition in relations.items()
    )
    return f"WITH {definitions}\nSELECT * FROM ({sql})"
