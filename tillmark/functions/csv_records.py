"""Strict parsing of a column that holds one CSV record per row.

``from_csv`` silently repairs malformed quoting, which makes it unsuitable for feeds whose corrupt
records must be quarantined.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    when,
)

from tillmark.functions.columns import ColumnOrName, as_column
from tillmark.functions.text import null_if_empty

# One quoted or unquoted RFC 4180 field. Possessive quantifiers keep matching linear and avoid
# stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'


def split_csv_record(line: ColumnOrName, field_count: int) -> Column:
    """Split ``line`` into raw fields; return null if the quoting or field count is invalid."""
    line = as_column(line)
    is_well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{field_count - 1}}}\z"
    )
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    return when(is_well_formed, fields)


def field_value(field: Column) -> Column:
    """Unquote a field returned by :func:`split_csv_record`; an empty field becomes null."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return null_if_empty(when(field.startswith('"'), unquoted).otherwise(field))
