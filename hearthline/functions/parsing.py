"""Spark SQL expressions for lenient parsing of raw text. Malformed values become null instead of failing the job."""

from hearthline.functions.literals import is_in

# Strings that represent a missing value in source extracts.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")
_MAX_TOKEN_BYTES = max(len(token.encode()) for token in MISSING_TOKENS)

_INTEGER_PATTERN = r"^ *[+-]?\d++ *\z"
_NUMBER_PATTERN = r"^ *[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)? *\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"
_US_DATE_PATTERN = r"^\d\d/\d\d/(?!0000)\d{4}\z"
_CSV_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'


def null_if_missing(text: str) -> str:
    """Replace missing-value tokens with null."""
    return f"if(octet_length({text}) <= {_MAX_TOKEN_BYTES} AND {is_in(text, MISSING_TOKENS)}, NULL, {text})"


def null_if_nan(number: str) -> str:
    """Replace NaN with null, since Spark would otherwise count it and sort it above every number."""
    return f"nanvl({number}, NULL)"


def is_integer(text: str) -> str:
    """Check for an optionally signed integer, ignoring surrounding spaces."""
    return f"({text} RLIKE r'{_INTEGER_PATTERN}')"


def is_number(text: str) -> str:
    """Check for a decimal number with optional sign, fraction and exponent, ignoring surrounding spaces."""
    return f"({text} RLIKE r'{_NUMBER_PATTERN}')"


def parse_number(text: str) -> str:
    """Parse a finite double, or return null. A plain cast would also accept 'NaN', 'Infinity' and '3d'."""
    number = f"double({text})"
    return f"if({is_number(text)} AND abs({number}) < double('inf'), {number}, NULL)"


def parse_key(text: str) -> str:
    """Convert an identifier to a bigint key. Values like '17' and '17.0' are cast; other text is hashed."""
    digits = rf"regexp_extract({text}, r'^ *(\d+)(\.0*)? *\z', 1)"
    return f"if({text} IS NULL, NULL, coalesce(try_cast({digits} AS bigint), xxhash64({text})))"


def parse_timestamp(text: str) -> str:
    """Parse yyyy-MM-dd, yyyy-MM-dd HH:mm:ss or MM/dd/yyyy as a timestamp_ntz, or return null.

    The cast rejects invalid dates and is much cheaper than parsing with a format pattern.
    """
    iso_date = f"concat_ws('-', substr({text}, 7, 4), substr({text}, 1, 2), substr({text}, 4, 2))"
    return (
        f"try_cast(CASE WHEN {text} RLIKE r'{_ISO_DATE_PATTERN}' THEN {text} "
        f"WHEN {text} RLIKE r'{_US_DATE_PATTERN}' THEN {iso_date} END AS timestamp_ntz)"
    )


def parse_header(line: str) -> str:
    """Split a CSV header line into unquoted column names, stripping any byte-order mark.

    ``from_csv`` cannot do this because it needs to know the number of fields in advance.
    """
    fields = rf"regexp_extract_all(concat(trim(LEADING '\uFEFF' FROM {line}), ','), r'{_CSV_FIELD_PATTERN}', 1)"
    unquoted = """replace(substr(name, 2, length(name) - 2), '""', '"')"""
    return (
        f"""transform({fields}, name -> if(startswith(name, '"'), {unquoted}, name))"""
    )
