"""Reading dates written in mixed layouts, with built-in Spark expressions only.

Each accepted layout is compiled once, on the driver, into anchored Java
regular expressions.  A value is read by the first layout whose expression
matches all of it and whose year, month and day form a real calendar date;
anything else becomes NULL.  Values are read inside ``transform``, also single
ones: a dozen patterns for each of many columns would otherwise become one
generated method that is too long for the JVM to compile.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The accepted layouts, in priority order, in strptime notation.
DATE_FORMATS = [
    "%Y-%m-%d",
    "%Y/%m/%d",
    "%Y-%m-%dT%H:%M:%S",
    "%Y/%m/%dT%H:%M:%S",
    "%Y/%m/%d %I:%M:%S %p",
    "%m/%d/%Y",
    "%m/%d/%y",
    "%d/%m/%Y",
    "%d/%m/%y",
    "%d-%m-%Y",
    "%d-%m-%y",
    "%Y.%m.%d",
    "%Y.%m.%d %H:%M:%S",
]

# Two-digit years up to this value are read as 20xx, later ones as 19xx.
TWO_DIGIT_YEAR_PIVOT = 68

# What each directive may match (ASCII digits only; the input is not trimmed), with date parts as groups.
_DIRECTIVES = {
    "Y": "((?!0000)[0-9]{4})",
    "y": "([0-9]{2})",
    "m": "(1[0-2]|0?[1-9])",
    "d": "(?: (?=[1-9](?![0-9])))?(3[01]|[12][0-9]|0?[1-9])",
    "H": "(?:2[0-3]|[01]?[0-9])",
    "I": "(?:1[0-2]|0?[1-9])",
    "M": "[0-5]?[0-9]",
    "S": "[0-5]?[0-9]",
    "p": "(?:AM|PM)",
}
# White space of any script, which includes the ASCII separators.
_SPACE = r"[\s\x1c-\x1f\x85\p{Z}]+"


@lru_cache(maxsize=None)
def compile_layout(fmt: str) -> tuple[str, str]:
    """Turn a strptime layout into an anchored regex and the replacement that writes its date as year-month-day."""
    pattern, parts = "(?i)\\A", []
    for piece in re.findall(r"%.|\s+|[^%\s]", fmt):
        if piece[0] == "%":
            pattern += _DIRECTIVES[piece[1]]
            parts += [piece[1]] if piece[1] in "Yymd" else []
        else:
            pattern += _SPACE if piece.isspace() else piece if piece.isalnum() else "\\" + piece
    if re.search("%[^p]%[^p]", fmt):
        raise ValueError(f"layout {fmt!r} needs a separator between numeric fields")
    year = parts.index("Y" if "Y" in parts else "y") + 1
    return pattern + "\\z", f"${year}-${parts.index('m') + 1}-${parts.index('d') + 1}"


def _iso_date(text: Column, fmt: str) -> Column:
    """The year-month-day text of a value that matches ``fmt``."""
    pattern, parts = compile_layout(fmt)
    found = F.regexp_replace(text, pattern, parts)
    if "%y" not in fmt:
        return found
    return F.concat(F.when(found <= f"{TWO_DIGIT_YEAR_PIVOT}-99", "20").otherwise("19"), found)


def _layout_date(text: Column, fmt: str) -> Column:
    """The date a single layout reads from ``text``, or NULL, also for impossible dates such as 30 February."""
    return F.when(text.rlike(compile_layout(fmt)[0]), _iso_date(text, fmt)).try_cast("date")


def _by_layout(text: Column, result: Callable[[int, str], Column]) -> Column:
    """``result`` (of number and layout) for the first accepted layout whose pattern matches ``text``, else NULL.

    Layouts are told apart by their separator first, so most patterns are never tried.
    """
    found = F  # F.when begins a chain of cases, and when() of a column extends it
    for separator in "/-.":
        within = F
        for number, fmt in enumerate(DATE_FORMATS, 1):
            if separator in fmt:
                within = within.when(text.rlike(compile_layout(fmt)[0]), result(number, fmt))
        found = found.when(F.contains(text, F.lit(separator)), within)
    return found


def _read(text: Column) -> Column:
    return _by_layout(text, lambda _, fmt: _iso_date(text, fmt)).try_cast("date")


def _each(text: Column, read: Callable[[Column], Column]) -> Column:
    return F.get(F.transform(F.array(text), read), F.lit(0))


def parse_date(col: Column | str, formats: list[str] | None = None) -> Column:
    """Read a text column as a date: the first layout that reads all of it wins.

    For the default layouts, at most one layout can read a text as a real
    date when several patterns match it (a month-first and a day-first
    reading of the same text only both match when both numbers are 12 or
    less, and then the first is always a real date), so the first matching
    pattern decides.  Custom layouts are tried one after the other with full
    fallback.
    """
    text = F.col(col) if isinstance(col, str) else col
    if formats is not None:
        return F.coalesce(*[_layout_date(text, f) for f in formats])
    return _each(text, _read)


def read_dates(df: DataFrame, columns: list[str], keep_raw_flags: str | None = None) -> DataFrame:
    """``df`` with each of ``columns`` (text) replaced by its date.

    With ``keep_raw_flags`` set to a prefix, a boolean column ``<prefix><i>``
    records whether the i-th column was non-NULL before.
    """
    cols = [c for c in columns if c in df.columns]
    if not cols:
        return df
    dated = df.withColumn("__dates", F.transform(F.array(*[F.col(f"`{c}`") for c in cols]), _read))
    out = [F.col("__dates")[cols.index(c)].alias(c) if c in cols else F.col(f"`{c}`") for c in df.columns]
    if keep_raw_flags is not None:
        out += [F.col(f"`{c}`").isNotNull().alias(f"{keep_raw_flags}{i}") for i, c in enumerate(cols)]
    return dated.select(*out)


def date_layout(col: Column | str, formats: list[str] | None = None) -> Column:
    """1-based number of the layout that reads the value, 0 if none, NULL for NULL."""
    text = F.col(col) if isinstance(col, str) else col
    if formats is not None:
        branches = [F.when(_layout_date(text, f).isNotNull(), F.lit(i + 1)) for i, f in enumerate(formats)]
        return F.when(text.isNotNull(), F.coalesce(*branches, F.lit(0)))

    def number(value: Column) -> Column:
        return _by_layout(value, lambda i, fmt: F.when(_iso_date(value, fmt).try_cast("date").isNotNull(), i))

    return F.when(text.isNotNull(), F.coalesce(_each(text, number), F.lit(0)))


def date_readings(col: Column | str) -> Column:
    """The dates that the accepted layouts read from a text, in priority order, without NULLs."""
    text = F.col(col) if isinstance(col, str) else col

    def readings(value: Column) -> Column:
        # Only layouts with the separator of the text, and its year at the same end, can read it.
        found = F
        for separator in "/-.":
            by_year = {True: [], False: []}
            for fmt in DATE_FORMATS:
                if separator in fmt:
                    by_year[fmt.startswith("%Y")].append(_layout_date(value, fmt))
            first, last = (F.array_compact(F.array(*by_year[k]).cast("array<date>")) for k in (True, False))
            found = found.when(F.contains(value, F.lit(separator)), F.when(value.rlike(r"\A[0-9]{4}"), first).otherwise(last))
        return found.otherwise(F.array().cast("array<date>"))

    return _each(text, readings)


def to_date_column(col: Column | str, dtype: T.DataType) -> Column:
    """Convert a column of any type to a date the way the cleaning rules do.

    Text is parsed with :func:`parse_date`; dates are kept; timestamps keep
    their calendar day; any other type has no date reading and becomes NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.StringType):
        return parse_date(c)
    if isinstance(dtype, T.DateType):
        return c
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    return F.lit(None).cast("date")
