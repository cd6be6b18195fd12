"""SQL expressions for calendar keys and durations, all independent of the session time zone."""

_SECONDS_PER_DAY = 86_400


def year_month(timestamp: str) -> str:
    """Return the yyyy-MM key of a date or TIMESTAMP_NTZ."""
    return f"substr(string(date({timestamp})), 1, 7)"


def month_index(month_key: str) -> str:
    """Convert a yyyy-MM key to an integer index in which consecutive months differ by one."""
    return f"(int(substr({month_key}, 1, 4)) * 12 + int(substr({month_key}, 6, 2)) - 1)"


def month_index_from_date(timestamp: str) -> str:
    """Return the ``month_index`` of a date or TIMESTAMP_NTZ."""
    return f"(year({timestamp}) * 12 + month({timestamp}) - 1)"


def month_index_to_key(index: str) -> str:
    """Convert a ``month_index`` back to its yyyy-MM key."""
    return f"format_string('%04d-%02d', ({index}) div 12, ({index}) % 12 + 1)"


def elapsed_days(start: str, end: str) -> str:
    """Return elapsed days, floored: minus two hours gives -1, and two hours spanning midnight gives 0.

    Uses subtraction because ``timestampdiff`` would convert TIMESTAMP_NTZ values through the session time zone.
    """
    return f"int(floor(bigint({end} - {start}) / {_SECONDS_PER_DAY}))"


def extract_delivery_yyyymm(file_name: str) -> str:
    """Extract the first six consecutive digits (yyyyMM) from a source file name, or null if there is no match."""
    return f"regexp_substr({file_name}, '[0-9]{{6}}')"


def extract_delivery_month(file_name: str) -> str:
    """Format the first six consecutive digits of a source file name as yyyy-MM, or null if there is no match."""
    return f"overlay({extract_delivery_yyyymm(file_name)} PLACING '-' FROM 5 FOR 0)"
