"""DuckDB reference queries for testing cleaning, profiling and data quality checks."""

from ledgerlake.functions.sql import order_desc_nulls_first, count_if, over, percent
from ledgerlake.schema import BUSINESS_COLUMNS, DATE, TEXT, TIMESTAMP

_CODE_COLUMNS = "transaction_type currency transaction_status payment_channel payment_method merchant_category card_network"
_REQUIRED_COLUMNS = (
    "transaction_id transaction_date transaction_type amount currency transaction_status"
    " customer_id account_id branch_id"
).split()
_INVALID_STATUS_PREDICATE = (
    "transaction_status NOT IN ('SUCCESS', 'FAILED', 'REVERSED', 'PENDING', 'DECLINED')"
)
_DATE_FORMATS = {
    "ymd_time": (r"\d{4}-\d\d?-\d\d? \d\d?:[0-5]?\d:[0-5]?\d", "%Y-%m-%d %H:%M:%S"),
    "mdy_slash": (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    "dmy_dash": (r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y"),
    "ymd": (r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
    "dmy_slash": (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
}


def _trimmed(name: str) -> str:
    return f"nullif(trim({name}, ' '), '')"


def _parse_timestamp(name: str, format_name: str) -> str:
    pattern, strptime_format = _DATE_FORMATS[format_name]
    text = _trimmed(name)
    matches_format = (
        f"regexp_full_match({text}, '{pattern}') AND NOT contains({text}, '0000')"
    )
    return (
        f"CASE WHEN {matches_format} THEN try_strptime({text}, '{strptime_format}') END"
    )


def _date_formats_for(name: str) -> list[str]:
    return [
        fmt for fmt in _DATE_FORMATS if fmt != "ymd_time" or name == "transaction_date"
    ]


def _cleaned(name: str) -> str:
    text = _trimmed(name)
    dtype = BUSINESS_COLUMNS[name].simpleString()
    if dtype.startswith("decimal"):
        is_number = (
            rf"regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
        )
        return f"CASE WHEN {is_number} THEN TRY_CAST({text} AS {dtype}) END"
    if dtype in ("date", "timestamp_ntz"):
        parse_exprs = ", ".join(
            _parse_timestamp(name, fmt) for fmt in _date_formats_for(name)
        )
        return f"CAST(coalesce({parse_exprs}) AS {dtype.removesuffix('_ntz')})"
    word_char = r"[\pL\pM\p{Nd}'']"
    expr_by_column = {
        "is_flagged_fraud": f"""CASE WHEN lower({text}) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
            WHEN lower({text}) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END""",
        "customer_gender": f"MAP {{'m': 'M', 'male': 'M', 'f': 'F', 'female': 'F', 'other': 'OTHER'}}[lower({text})]",
        "customer_email": f"""CASE WHEN contains(lower({text})[2:-2], 'at') OR regexp_matches({text}, '(?s)@.*[.]')
            THEN replace(lower({text}), '_at_', '@') END""",
        "customer_phone": rf"CASE WHEN regexp_full_match({text}, '\d+([.]0)?') THEN split_part({text}, '.', 1) END",
        "customer_country": f"""array_to_string([
            CASE WHEN regexp_matches(piece, '{word_char}') THEN upper(piece[1]) || lower(piece[2:]) ELSE piece END
            FOR piece IN regexp_extract_all({text}, '(?s){word_char}+|.')], '')""",
    }
    return expr_by_column.get(
        name, f"upper({text})" if name in _CODE_COLUMNS.split() else text
    )


def _select_cleaned(*column_names: str, also: str = "") -> str:
    return f"SELECT {', '.join(f'{_cleaned(name)} AS {name}' for name in column_names)}{also} FROM bronze_ledger"


def _columns_of_type(*dtypes: object) -> list[str]:
    return [name for name, dtype in BUSINESS_COLUMNS.items() if dtype in dtypes]


_CONTACT_COLUMNS = ("customer_gender", "customer_email", "customer_phone")

CLEAN_LEDGER = _select_cleaned(*BUSINESS_COLUMNS, also=", source_file_name, loaded_at")
CLEAN_TEXT_COLUMNS = _select_cleaned(
    *[name for name in _columns_of_type(TEXT) if name not in _CONTACT_COLUMNS]
)
CLEAN_DATE_COLUMNS = _select_cleaned(
    "transaction_id", *_columns_of_type(TIMESTAMP, DATE)
)
CLEAN_NUMBER_AND_FLAG_COLUMNS = _select_cleaned(
    "transaction_id",
    *[
        name
        for name in BUSINESS_COLUMNS
        if name not in _columns_of_type(TEXT, TIMESTAMP, DATE)
    ],
)
CLEAN_CONTACT_COLUMNS = f"""
    SELECT transaction_id, customer_gender, customer_email,
        CASE WHEN regexp_matches(customer_email, '(?s)@.*[.]') THEN customer_email END AS strict_email, customer_phone
    FROM ({_select_cleaned("transaction_id", *_CONTACT_COLUMNS)})
"""

_VERSION_NUMBER = f"""row_number() OVER (
    PARTITION BY transaction_id ORDER BY {order_desc_nulls_first("loaded_at", *BUSINESS_COLUMNS, "source_file_name")})"""
DEDUPLICATED_LEDGER = f"SELECT * FROM silver_ledger QUALIFY transaction_id IS NULL OR {_VERSION_NUMBER} = 1"

_CLEANING_OUTCOMES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {_trimmed(name)} IS NULL AS missing, {_cleaned(name)} IS NOT NULL AS kept
    FROM bronze_ledger"""
    for name in BUSINESS_COLUMNS
)
CLEANING_LOSS_PROFILE = f"""
    SELECT column_name, {count_if("missing")} AS missing_values,
        {count_if("NOT missing AND NOT kept")} AS rejected_values, {count_if("kept")} AS kept_values,
        {percent(count_if("NOT missing AND NOT kept"), count_if("NOT missing"))} AS rejected_pct
    FROM (SELECT unnest({list(BUSINESS_COLUMNS)}) AS column_name) LEFT JOIN ({_CLEANING_OUTCOMES}) USING (column_name)
    GROUP BY column_name
"""


def _count_date_formats(name: str) -> str:
    when_clauses = " ".join(
        f"WHEN {_parse_timestamp(name, fmt)} IS NOT NULL THEN '{fmt}'"
        for fmt in _date_formats_for(name)
    )
    return f"""
        SELECT '{name}' AS column_name,
            CASE WHEN {_trimmed(name)} IS NULL THEN 'missing' {when_clauses} ELSE 'unparsed' END AS layout,
            count(*) AS value_count,
            {count_if(f"{_parse_timestamp(name, 'mdy_slash')} <> {_parse_timestamp(name, 'dmy_slash')}")} AS ambiguous_count
        FROM bronze_ledger GROUP BY ALL
    """


DATE_FORMAT_AUDIT = " UNION ALL ".join(
    map(_count_date_formats, _columns_of_type(TIMESTAMP, DATE))
)

MISSING_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, transaction_id, source_file_name, loaded_at"
    f" FROM silver_ledger WHERE {name} IS NULL"
    for name in _REQUIRED_COLUMNS
)
DUPLICATE_TRANSACTIONS = """
    SELECT transaction_id, count(*) AS record_count, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM silver_ledger GROUP BY transaction_id HAVING count(transaction_id) > 1
"""
INVALID_STATUSES = f"""
    SELECT transaction_status, count(*) AS record_count FROM silver_ledger WHERE {_INVALID_STATUS_PREDICATE} GROUP BY ALL
"""
_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT 'not_null', '{name}', count(*) - count({name}) FROM silver_ledger"
    for name in _REQUIRED_COLUMNS
)
CHECK_RESULTS = f"""
    SELECT *, failures = 0 AS passed FROM (
        SELECT 'unique' AS check_name, 'transaction_id' AS column_name, count(*) AS failures
        FROM ({DUPLICATE_TRANSACTIONS})
        UNION ALL SELECT 'accepted_values', 'transaction_status', {count_if(_INVALID_STATUS_PREDICATE)} FROM silver_ledger
        UNION ALL {_NULL_COUNTS}
    )
"""

_ROWS_WITH_REJECTION_REASON = f"""
    SELECT *, CASE {" ".join(f"WHEN {name} IS NULL THEN 'missing_{name}'" for name in _REQUIRED_COLUMNS)}
        WHEN {_INVALID_STATUS_PREDICATE} THEN 'unaccepted_status' END AS reason
    FROM ({CLEAN_LEDGER})
"""
VALID_ROWS = f"SELECT * EXCLUDE (reason) FROM ({_ROWS_WITH_REJECTION_REASON}) WHERE reason IS NULL"
ACCEPTED_ROWS = over(DEDUPLICATED_LEDGER, silver_ledger=VALID_ROWS)
REJECTED_ROWS = over(
    f"""
    SELECT transaction_id, source_file_name, loaded_at, reason FROM judged WHERE reason IS NOT NULL
    UNION ALL
    SELECT transaction_id, source_file_name, loaded_at, 'superseded' FROM judged WHERE reason IS NULL
    QUALIFY {_VERSION_NUMBER} > 1
    """,
    judged=_ROWS_WITH_REJECTION_REASON,
)

_IMPLAUSIBLE_PREDICATES = {
    ("not_after_load", "transaction_date"): "transaction_date > loaded_at",
    ("not_after_transaction", "customer_dob"): "customer_dob > transaction_date",
    (
        "not_after_transaction",
        "account_open_date",
    ): "account_open_date > transaction_date",
    ("in_range", "credit_score"): "credit_score < 300 OR credit_score > 850",
    ("in_range", "interest_rate"): "interest_rate < 0 OR interest_rate > 1",
    ("positive", "amount"): "amount <= 0",
    ("positive", "loan_amount"): "loan_amount <= 0",
    ("positive", "tenure_months"): "tenure_months <= 0",
    (
        "given_for_repayment",
        "loan_id",
    ): "transaction_type = 'REPAYMENT' AND loan_id IS NULL",
}
PLAUSIBILITY_RESULTS = " UNION ALL ".join(
    f"""SELECT '{check}' AS check_name, '{column}' AS column_name, count(*) AS failures, count(*) = 0 AS passed
        FROM silver_ledger WHERE {predicate}"""
    for (check, column), predicate in _IMPLAUSIBLE_PREDICATES.items()
)
