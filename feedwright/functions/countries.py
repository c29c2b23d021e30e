"""Country dimension as literal map expressions.

The dimension is tiny and fixed, so a lookup is a map access inside the
projection: no join, no broadcast, no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.config import COUNTRY_NAMES, TABLE_PREFIX, UNKNOWN_COUNTRY
from feedwright.functions.cells import strip_whitespace


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _name_map(names: Mapping[str, str]) -> Column:
    pairs = []
    for code, name in names.items():
        pairs += [F.lit(code), F.lit(name)]
    return F.create_map(*pairs)


def lookup_code(c: str | Column) -> Column:
    """The code used for the lookup: surrounding whitespace removed, case kept."""
    return strip_whitespace(_col(c))


def country_name(c: str | Column, names: Mapping[str, str] = COUNTRY_NAMES) -> Column:
    """Country name of a code, ``Unknown Country`` for anything unmatched or NULL."""
    found = F.try_element_at(_name_map(names), lookup_code(c))
    return F.coalesce(found, F.lit(UNKNOWN_COUNTRY))


def table_names(names: Mapping[str, str] = COUNTRY_NAMES) -> list[str]:
    """Names of the country tables."""
    return [(TABLE_PREFIX + name).lower() for name in names.values()]


def country_table(c: str | Column, names: Mapping[str, str] = COUNTRY_NAMES) -> Column:
    """``table_<name in lower case>`` for a routable code, NULL otherwise."""
    tables = dict(zip(names, table_names(names)))
    return F.try_element_at(_name_map(tables), lookup_code(c))


def is_routable(c: str | Column, names: Mapping[str, str] = COUNTRY_NAMES) -> Column:
    """True when the code routes to a country table (never NULL)."""
    return F.coalesce(country_table(c, names).isNotNull(), F.lit(False))
