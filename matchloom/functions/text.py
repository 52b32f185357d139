"""Parsing and normalization of manually entered names, prices and CSV records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
)

# Matches one RFC 4180 field. Possessive quantifiers prevent a regex stack overflow on very long fields.
CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'

_PRICE_PATTERN = r"\A *\$?([0-9]{1,9}(?:\.[0-9]{2})?) *\z"


def normalize_name(name_col: str) -> Column:
    """Lowercase a name and collapse and trim its whitespace. Returns null if the result is empty."""
    return nullif(trim(regexp_replace(lower(name_col), r"[ \t\r\n]+", " ")), lit(""))


def parse_price_cents(price_col: str) -> Column:
    """Parse a price such as ``$7.50`` or ``12`` into cents. Returns null for any other format."""
    return (
        regexp_extract(price_col, _PRICE_PATTERN, 1).try_cast("decimal(11, 2)") * 100
    ).cast("long")


def build_csv_field_pattern(value_pattern: str) -> str:
    """Build a regex for an optionally quoted CSV field that is empty or matches ``value_pattern``."""
    return f'(?:"(?:{value_pattern})?"|(?:{value_pattern})?)'


def quote_csv_field(text_col: str) -> Column:
    """Encode a string as a CSV field, quoting it only if it is empty or needs escaping. Null becomes an empty field."""
    quoted = concat(lit('"'), replace(text_col, lit('"'), lit('""')), lit('"'))
    return when(col(text_col).rlike(r'\A\z|[",\r\n]'), quoted).otherwise(
        coalesce(text_col, lit(""))
    )


def unquote_csv_field(field_col: str) -> Column:
    """Decode a well-formed CSV field. An empty field becomes null, whether or not it is quoted."""
    unquoted = (
        f"""replace(substring({field_col}, 2, length({field_col}) - 2), '""', '"')"""
    )
    return expr(
        f"""nullif(if(startswith({field_col}, '"'), {unquoted}, {field_col}), '')"""
    )
