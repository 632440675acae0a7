"""Cleaning rules for raw string columns. Invalid input returns null and never raises.

These rules avoid ``nullif`` because Spark evaluates its argument in a separate projection, copying the entire wide row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Accepted values for booleans (lowercase) and genders (uppercase).
TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")
GENDER_ALIASES = {"M": ("M", "MALE"), "F": ("F", "FEMALE"), "OTHER": ("OTHER",)}

_WORD_CHARACTERS = r"\p{L}\p{M}\p{Nd}'"
_TITLE_CASE_PATTERN = r"\A[A-Z][a-z]*+(?:[ -][A-Z][a-z]*+)*+\z"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_PLAIN_NUMBER_PATTERN = rf"\A{_DECIMAL_PATTERN}\z"
_SCIENTIFIC_NUMBER_PATTERN = rf"\A({_DECIMAL_PATTERN})[eE]([+-]?[0-9]++)\z"


def clean_text(raw: Column) -> Column:
    """Trim leading and trailing spaces and convert empty strings to null. Tabs and case are preserved."""
    text = F.trim(raw)
    return F.when(text != "", text)


def clean_code(raw: Column) -> Column:
    """Trim text and convert it to uppercase."""
    return F.upper(clean_text(raw))


def clean_title(raw: Column) -> Column:
    """Trim text and convert it to title case: ``VEL-MARISSA`` becomes ``Vel-Marissa``.

    Any punctuation except an apostrophe is a word boundary, whereas ``initcap`` only splits on spaces.
    """

    def capitalise(token: Column) -> Column:
        capitalised = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(f"[{_WORD_CHARACTERS}]"), capitalised).otherwise(
            token
        )

    token_pattern = F.lit(f"[{_WORD_CHARACTERS}]+|[^{_WORD_CHARACTERS}]+")
    tokens = F.regexp_extract_all(clean_text(raw), token_pattern, 0)
    # Fast path: most values are already clean, and a regex check is much cheaper than tokenising.
    return F.when(raw.rlike(_TITLE_CASE_PATTERN), raw).otherwise(
        F.array_join(F.transform(tokens, capitalise), "")
    )


def clean_decimal(raw: Column, precision: int = 18, scale: int = 2) -> Column:
    """Parse plain or scientific notation, rounding half away from zero. Return null on invalid input or overflow.

    Values are validated by regex first because a cast alone also accepts tabs and non-ASCII digits.
    """
    text = F.trim(raw)
    number = F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text).when(
        text.rlike(_SCIENTIFIC_NUMBER_PATTERN), _clamp_exponent(text)
    )
    return number.try_cast(DecimalType(precision, scale))


def _clamp_exponent(text: Column) -> Column:
    """Clamp the exponent of a number in scientific notation so that it is safe to cast.

    Even ``try_cast`` hangs or raises on ``1e-2000000000``. Once an exponent shifts every digit outside
    the widest decimal type, larger magnitudes give the same result, so it is clamped to that limit.
    """
    mantissa = F.regexp_extract(text, _SCIENTIFIC_NUMBER_PATTERN, 1)
    exponent = F.regexp_extract(text, _SCIENTIFIC_NUMBER_PATTERN, 2).cast("double")
    max_exponent = F.length(text) + 40
    clamped_exponent = F.greatest(F.least(exponent, max_exponent), -max_exponent).cast(
        "int"
    )
    return F.when(
        mantissa.rlike("[1-9]"), F.concat_ws("e", mantissa, clamped_exponent)
    ).otherwise("0")


def clean_number(raw: Column) -> Column:
    """Parse and round to a whole number: ``712.0`` becomes 712 and ``649.5`` becomes 650."""
    return clean_decimal(raw, 38, 0)


def clean_boolean(raw: Column) -> Column:
    """Parse a boolean, ignoring case. Return null for unrecognised values."""
    normalised = F.lower(F.trim(raw))
    return F.when(normalised.isin(*TRUE_VALUES), True).when(
        normalised.isin(*FALSE_VALUES), False
    )


def clean_gender(raw: Column) -> Column:
    """Map gender aliases to ``M``, ``F`` or ``OTHER``, ignoring case. Return null for unrecognised values."""
    normalised = F.upper(F.trim(raw))
    return F.coalesce(
        *[
            F.when(normalised.isin(*aliases), gender)
            for gender, aliases in GENDER_ALIASES.items()
        ]
    )


def clean_email(raw: Column, strict: bool = False) -> Column:
    """Lowercase an email address and replace ``_at_`` with ``@``. Return null if it is invalid.

    A valid address has a dot somewhere after an ``@``. The bank's existing rule also accepts any
    string with ``at`` between other characters, such as ``nathan``; ``strict`` disables that fallback.
    """
    address = F.lower(F.trim(raw))
    normalised = F.replace(address, F.lit("_at_"), F.lit("@"))
    # If there is no ``@``, the search starts at position 0 and returns no match.
    is_valid = F.position(F.lit("."), normalised, F.instr(normalised, "@")) > 0
    if not strict:
        is_valid |= address.rlike("(?s).at.")
    return F.when(is_valid, normalised)


def clean_phone(raw: Column) -> Column:
    """Return a digits-only phone number without the ``.0`` suffix spreadsheets add, or null for other formats."""
    text = F.trim(raw)
    return F.when(text.rlike(r"\A[0-9]++(?:\.0)?\z"), F.substring_index(text, ".", 1))
