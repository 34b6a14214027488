"""Column expressions for bands, intervals, labels and documents.

Each function returns a ``Column`` built from Spark built-ins, so it runs inside whole-stage code
generation wherever it is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.schema import FLAG_PREFIX

# Age bands of the prevalence reports: left-closed upper bounds and their labels; the last label
# takes every other row, missing and NaN ages included.
AGE_BAND_BOUNDS = (30, 50, 70)
AGE_BAND_LABELS = ("Under 30", "30-50", "50-70", "70+")

# Right-closed age intervals of the age-interval report, as edges.
AGE_INTERVAL_EDGES = (0, 20, 40, 60, 80, 101)

# ISO-8601 text for timestamps with microseconds, written in UTC.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_band(
    age: Column | str,
    bounds: Sequence[float] = AGE_BAND_BOUNDS,
    labels: Sequence[str] = AGE_BAND_LABELS,
    null_label: str | None = None,
) -> Column:
    """Left-closed bands: ``labels[i]`` for ``age < bounds[i]``, the last label otherwise.

    A missing or NaN age falls in the last band unless ``null_label`` is given.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one more label than bounds")
    c = _col(age)
    expr = None
    if null_label is not None:
        expr = F.when(c.isNull() | F.isnan(c), F.lit(null_label))
    for bound, label in zip(bounds, labels):
        expr = F.when(c < F.lit(bound), F.lit(label)) if expr is None else expr.when(c < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def interval_label(lo: float, hi: float) -> str:
    """Text of the right-closed interval (lo, hi]."""
    return f"({lo:g}, {hi:g}]"


def right_closed_interval(value: Column | str, edges: Sequence[float] = AGE_INTERVAL_EDGES) -> Column:
    """Label ``(lo, hi]`` of the interval that holds ``value``; null outside all of them."""
    c = _col(value)
    expr = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        label = F.lit(interval_label(lo, hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def readable_label(name: Column | str, prefix: str = FLAG_PREFIX) -> Column:
    """Readable text for a flag column name.

    Every ``prefix`` is removed, each ``_`` becomes a space, and each letter is upper-cased when it
    starts the text or follows a non-letter and lower-cased otherwise: ``dx_covid19_long`` gives
    ``Covid19 Long``. The text is split into runs of letters and non-letters and ``initcap`` is
    applied to each run, since ``initcap`` alone only starts words after a space.
    """
    text = F.replace(_col(name), F.lit(prefix), F.lit(""))
    text = F.translate(text, "_", " ")
    runs = F.regexp_extract_all(text, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")


def fixed_decimals(value: Column | str, digits: int) -> Column:
    """``value`` as text with exactly ``digits`` decimals and no thousands separator.

    Rounds the exact binary value half to even (6.25 gives ``6.2``, 0.15 gives ``0.1``), as
    ``format_number`` does; its grouping commas are removed. Null stays null.
    """
    return F.replace(F.format_number(_col(value), digits), F.lit(","), F.lit(""))


def count_label(value: Column | str) -> Column:
    """A count as integer text (``12.0`` gives ``12``); null stays null."""
    return _col(value).cast("bigint").cast("string")


def percent_label(ratio: Column | str, digits: int = 1) -> Column:
    """A ratio as a percentage text with ``digits`` decimals and a ``%`` sign; null stays null."""
    return F.concat(fixed_decimals(_col(ratio) * F.lit(100.0), digits), F.lit("%"))


def normalised_sex(sex: Column | str) -> Column:
    """``F``, ``M``, ``other`` or ``missing`` from free-typed sex text.

    Case and surrounding spaces are ignored: ``' f'``, ``'female'`` and ``'F '`` are ``F``. A null
    or empty value is ``missing``; anything else, such as ``U`` or ``X``, is ``other``.
    """
    s = F.lower(F.trim(_col(sex)))
    return (
        F.when(s.isNull() | (s == F.lit("")), F.lit("missing"))
        .when(s.isin("f", "female"), F.lit("F"))
        .when(s.isin("m", "male"), F.lit("M"))
        .otherwise(F.lit("other"))
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """``YYYY-MM`` of a timestamp in UTC, whatever the session time zone."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def json_document(columns: Sequence[str]) -> Column:
    """One JSON object per row with every named column present, nulls written as ``null``.

    Timestamps are ISO-8601 text in UTC with microseconds.
    """
    return F.to_json(
        F.struct(*[F.col(c) for c in columns]),
        {"ignoreNullFields": "false", "timestampFormat": ISO_MICROS, "timeZone": "UTC"},
    )
