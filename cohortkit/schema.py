"""Column conventions of patient record tables.

Diagnosis flags are found by their name prefix, never from a fixed list, so a table with more or
fewer flags works unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

FLAG_PREFIX = "dx_"

KEY = "patient_id"

# Registry number used by intake for unidentified patients.
PLACEHOLDER_PATIENT_ID = 900000000000

# A record feed is delivered in this order; rows tied on it are exact copies.
ARRIVAL_ORDER = ("received_at", "source_file", "line_no")

# A delivered line is identified by its file and line number.
LINE_KEY = ("source_file", "line_no")

# The four diagnoses most reports single out, with the short names they use.
MAIN_FLAGS = ("dx_hypertension", "dx_type2_diabetes", "dx_obesity", "dx_heart_failure")
MAIN_FLAG_RATE_NAMES = {
    "dx_hypertension": "hypertension_rate",
    "dx_type2_diabetes": "diabetes_rate",
    "dx_obesity": "obesity_rate",
    "dx_heart_failure": "heart_failure_rate",
}
MAIN_FLAG_SHORT_NAMES = {
    "dx_hypertension": "hypertension",
    "dx_type2_diabetes": "diabetes",
    "dx_obesity": "obesity",
    "dx_heart_failure": "heart_failure",
}

# Whole-field tokens that raw CSV extracts use for a missing value (exact case).
MISSING_TOKENS = ("", "NA", "null", "NULL", "N/A", "n/a", "NaN", "#N/A", "None")


def flag_columns(source: DataFrame | StructType | list[str], prefix: str = FLAG_PREFIX) -> list[str]:
    """Names of the columns that start with ``prefix`` (case-sensitive), in table order."""
    if isinstance(source, DataFrame):
        names = source.columns
    elif isinstance(source, StructType):
        names = source.fieldNames()
    else:
        names = list(source)
    return [c for c in names if c.startswith(prefix)]
