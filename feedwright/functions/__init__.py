"""Column expressions: cell cleaning, date parsing and country lookup.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from feedwright.functions.cells import clean_cell, null_word, rtrim_spaces, strip_whitespace, unquote
from feedwright.functions.countries import country_name, country_table, is_routable
from feedwright.functions.dates import age_years, days_since, dob_as_yyyymmdd, parse_yyyymmdd, utc_date

__all__ = [
    "age_years",
    "clean_cell",
    "country_name",
    "country_table",
    "days_since",
    "dob_as_yyyymmdd",
    "is_routable",
    "null_word",
    "parse_yyyymmdd",
    "rtrim_spaces",
    "strip_whitespace",
    "unquote",
    "utc_date",
]
