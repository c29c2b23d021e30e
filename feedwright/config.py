"""Fixed vocabulary of the consultation feed: header, null words, widths, countries."""

from __future__ import annotations

import datetime as _dt

# The ten business columns, in the order a feed header must name them.
REQUIRED_HEADER = (
    "Customer_Name",
    "Customer_Id",
    "Open_Date",
    "Last_Consulted_Date",
    "Vaccination_Id",
    "Dr_Name",
    "State",
    "Country",
    "DOB",
    "Is_Active",
)

# Lower-case column names used everywhere after the header check.
BUSINESS_COLUMNS = tuple(name.lower() for name in REQUIRED_HEADER)

DATE_COLUMNS = ("open_date", "last_consulted_date", "dob")
MANDATORY_COLUMNS = ("customer_name", "customer_id", "open_date")

# Cell texts that mean "no value" (the default missing-value words of the
# pandas CSV reader, matched exactly after unquoting).
NULL_WORDS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

MAX_ID_LENGTH = 18

# Declared widths of the staged columns, checked after trailing spaces are removed.
COLUMN_WIDTHS = {
    "customer_name": 255,
    "dr_name": 255,
    "vaccination_id": 5,
    "state": 5,
    "country": 5,
    "is_active": 1,
}

# Fixed-width columns: stored without trailing spaces.
PADDED_COLUMNS = ("vaccination_id", "state", "country", "is_active")

# Country codes that get a country table, with the name used for the table.
COUNTRY_NAMES = {
    "USA": "United_States",
    "IND": "India",
    "AU": "Australia",
    "CAN": "Canada",
    "PHL": "Philippines",
    "UK": "United_Kingdom",
    "DEU": "Germany",
    "FRA": "France",
    "JPN": "Japan",
    "CHN": "China",
    "BRA": "Brazil",
    "ZAF": "South_Africa",
    "RUS": "Russia",
}
UNKNOWN_COUNTRY = "Unknown Country"
TABLE_PREFIX = "table_"

DEFAULT_AS_OF = _dt.date(2026, 7, 1)

# Reject reasons, in the order the cleaning rules apply them.
REJECT_REASONS = ("unreadable_file", "missing_mandatory", "id_too_long", "bad_open_date")
