"""Clean raw document values and cast them to typed columns.

A value is *valid*, *missing* (the source has nothing usable, which is allowed for optional columns) or
*invalid* (the source value cannot be cast to the column type, which rejects the document).

The cleaners receive a JSON value in two forms: ``text``, the VARIANT cast to a string, and ``raw``, the
VARIANT itself. Reading a VARIANT is slow, so ``raw`` is evaluated only in the rare cases where the JSON
type is ambiguous from the text. ``placeholders`` resolves the strings substituted for numbers and long strings.
"""

from typing import NamedTuple

from tallyhouse.functions.variants import Placeholders, is_string
from tallyhouse.model import LINE_NUMBER_TYPE

# Characters to strip from a formatted number, and the stripped results that count as missing.
NON_NUMERIC_PATTERN = "[^0-9.-]"
EMPTY_NUMBER_LITERALS = "'', '-', '.'"

PLAIN_NUMBER_PATTERN = r"\A[0-9]+\.?[0-9]*\z"
SMALL_INTEGER_PATTERN = r"\A[0-9]{1,9}\z"

# Matches text that may be a container or floating-point number cast to a string.
MAYBE_NON_STRING_PATTERN = r"\A[\[{]|[0-9]E|Infinity"

# The only accepted date format: year, month and day, separated by dashes or slashes.
DATE_PATTERN = r"(?U)\A\s*([0-9]{4}[-/][0-9]{2}[-/][0-9]{2})\s*\z"


class CleanedValue(NamedTuple):
    """``value`` is null unless valid. When it is null, ``printed`` is true for invalid input but not missing input."""

    value: str
    printed: str


def clean_number(
    text: str, raw: str, data_type: str, placeholders: Placeholders = Placeholders()
) -> CleanedValue:
    """Parse an exact number of ``data_type``: ``"$2,410.00"`` becomes 2410.00, and ``"1.2.3"`` is invalid.

    JSON numbers keep their value. Strings keep only digits, decimal points and minus signs, so parentheses
    and ``CR`` do not negate. Rounding is half away from zero, except for line numbers, which round half to even.
    """
    is_non_string = (
        f"{text} RLIKE r'{MAYBE_NON_STRING_PATTERN}' AND NOT {is_string(raw)}"
    )
    digits = f"if({is_non_string}, {text}, regexp_replace({placeholders.string(text)}, '{NON_NUMERIC_PATTERN}', ''))"
    literal = placeholders.number(text)
    json_number = (
        f"if({literal} RLIKE '[eE]', string(try_cast({literal} AS DOUBLE)), {literal})"
    )
    # Failed casts are slow, so skip text that contains no digits.
    number = f"""CASE
        WHEN {text} RLIKE r'{PLAIN_NUMBER_PATTERN}' THEN {text}
        WHEN {placeholders.is_number(text)} THEN {json_number}
        WHEN {text} RLIKE '[0-9]' THEN {digits}
    END"""
    value = f"try_cast({number} AS {data_type})"
    if data_type == LINE_NUMBER_TYPE:
        rounded = (
            f"try_cast(bround(try_cast({number} AS DECIMAL(38, 27))) AS {data_type})"
        )
        value = f"if({text} RLIKE r'{SMALL_INTEGER_PATTERN}', try_cast({text} AS {data_type}), {rounded})"
    return CleanedValue(
        value, f"({text} != '' AND {digits} NOT IN ({EMPTY_NUMBER_LITERALS}))"
    )


def clean_date(text: str, placeholders: Placeholders = Placeholders()) -> CleanedValue:
    """Parse a date such as ``2025/07/04``. Unsupported formats are missing; nonexistent dates are invalid."""
    iso_date = f"replace(regexp_extract({placeholders.string(text)}, r'{DATE_PATTERN}', 1), '/', '-')"
    has_valid_year = f"{iso_date} RLIKE r'\\A(?!0000).'"
    return CleanedValue(
        f"if({has_valid_year}, try_cast({iso_date} AS DATE), NULL)",
        f"({iso_date} != '')",
    )


def clean_text(
    text: str,
    raw: str,
    placeholders: Placeholders = Placeholders(),
    *,
    keep_empty: bool,
) -> CleanedValue:
    """Return text verbatim. Numbers and booleans yield their JSON text; containers are invalid."""
    is_present = f"({text} IS NOT NULL)" if keep_empty else f"({text} != '')"
    is_container = f"(startswith({text}, '{{') OR startswith({text}, '[')) AND NOT {is_string(raw)}"
    return CleanedValue(
        f"if({is_present} AND NOT ({is_container}), {placeholders.original(text)}, NULL)",
        is_present,
    )
