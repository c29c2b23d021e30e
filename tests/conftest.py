"""Shared fixtures: one local Spark session and helpers that build small feed tables.

Every name, id and date in the rows the tests build is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession

from feedwright.sources.tables import FEED_LINE_COLUMNS

HEADER = "|H|Customer_Name|Customer_Id|Open_Date|Last_Consulted_Date|Vaccination_Id|Dr_Name|State|Country|DOB|Is_Active"
PLAIN_HEADER = HEADER[3:]
LOWER_HEADER = "|H|" + PLAIN_HEADER.lower()

FILE_SCHEMA = "file_id long, batch_id long, file_path string, received_at timestamp, header_line string"
LINE_SCHEMA = "file_id long, line_no long, " + ", ".join(f"{c} string" for c in FEED_LINE_COLUMNS[2:])
STAGING_SCHEMA = (
    "id long, batch_id long, customer_name string, customer_id string, open_date date, "
    "last_consulted_date date, vaccination_id string, dr_name string, state string, country string, "
    "dob date, is_active string, processed boolean"
)
CURRENT_SCHEMA = "customer_id string, customer_name string, country string, last_consulted_date date"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("feedwright-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def line(file_id, line_no, name, cid, open_date="20200101", last="20240101", vacc="VX1", dr="Doc", state="ON",
         country="USA", dob="01011980", active="A", lead="", marker="D", extra=None):
    """One feed line in the stored cell layout (envelope cells present by default)."""
    return (file_id, line_no, lead, marker, name, cid, open_date, last, vacc, dr, state, country, dob, active, extra)


def feed(spark, files, lines):
    """feed_files and feed_lines DataFrames from tuples."""
    received = dt.datetime(2026, 1, 1, 12, 0, 0)
    rows = [
        (f[0], f[1], f[2] if len(f) > 2 else f"in/{f[0]}.txt", f[4] if len(f) > 4 else received, f[3] if len(f) > 3 else HEADER)
        for f in files
    ]
    return spark.createDataFrame(rows, FILE_SCHEMA), spark.createDataFrame(lines, LINE_SCHEMA)


def staging(spark, rows):
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def d(text):
    return dt.date.fromisoformat(text)
