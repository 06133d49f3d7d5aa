"""Parse CSV text stored in a column, where Spark's file reader cannot be used.

`from_csv` requires a single schema for all rows and does not distinguish missing fields from empty ones. Each
delivery has its own header and may contain records with too few or too many fields, so records are split into arrays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote opens a quoted section only at the start of a field.
# Possessive quantifiers prevent a stack overflow on long values.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def split_records(text: Column) -> Column:
    """Split file contents into records, including the header. Preserve quoted line breaks and skip empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first record in the file contents, or null if there is none."""
    return F.nullif(F.regexp_extract(text, _RECORD, 0), F.lit(""))


def ends_inside_quotes(line: Column) -> Column:
    """Return true if the line ends inside a quoted field, meaning the record continues on the next line."""
    open_quote = r'"(?:[^"]++|"")*+'
    return line.contains('"') & line.rlike(
        rf'\A(?:(?:{open_quote}"|(?!"))[^,]*+,)*+{open_quote}\z'
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )
