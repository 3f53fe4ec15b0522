"""Raw CSV extracts held as whole-file text: records, fields, headers and malformed lines.

A file is split into records and fields with anchored Java regular
expressions (``regexp_extract_all``) and higher-order array functions, so
parsing runs inside the JVM, one task per file, and the records are then
exploded into rows that the rest of the job treats like any table.

CSV grammar handled: the first line is the header (a leading byte-order
mark is dropped); a field that starts with a double quote runs to the
closing quote and may hold commas and line breaks, with ``""`` standing for
a quote; CR LF, LF and CR end records; empty lines are blank, not records;
an empty field is NULL; white space inside values is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.names import resolve_names, standardize_name
from ..session import ship_library

# One field: a quoted run (quotes doubled inside, closing quote optional at end
# of file) followed by any stray text up to the next comma, or plain text.
_FIELD = '"(?:[^"]++|"")*+"?[^,\\r\\n]*+|[^,\\r\\n]*+'
# One record: fields separated by commas, ended by a line break or the end of the text.
RECORD_PATTERN = f"((?:{_FIELD})(?:,(?:{_FIELD}))*+)(?:\\r\\n|\\n|\\r|\\z)"
# Fields of one record, found left to right in the record with a comma put in
# front, so that every match is non-empty (an empty match would make the
# matcher skip the next character).  A record on its own can hold a CR anywhere.
FIELD_PATTERN = ',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'
_UNQUOTE = '(?s)^"((?:[^"]++|"")*+)"?(.*)$'
BOM = "﻿"


def _records(content: Column) -> Column:
    """All lines of a text as records (blank ones as ''), in file order."""
    text = F.regexp_replace(content, f"^{BOM}", "")
    recs = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)
    # The pattern also matches the empty rest of the text once at its very end.
    return F.slice(recs, 1, F.size(recs) - 1)


def split_fields(record: Column | str) -> Column:
    """Field values of one record, quoting removed, empty unquoted fields as NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        inner = F.concat(F.regexp_extract(f, _UNQUOTE, 1), F.regexp_extract(f, _UNQUOTE, 2))
        return (
            F.when(f == "", F.lit(None).cast("string"))
            .when(f.startswith('"'), F.regexp_replace(inner, '""', '"'))
            .otherwise(f)
        )

    return F.transform(raw, unquote)


def parse_extracts(
    files: DataFrame, id_col: str = "file_id", content_col: str = "content", carried: tuple[str, ...] = ()
) -> DataFrame:
    """One row per non-blank record of every file, with the ``carried`` columns of its file.

    Columns: ``id_col``, ``record_no`` (from 1, blank lines skipped, malformed
    records counted), ``header`` (header names as written), ``fields`` (the
    record's values), ``raw_text`` (the record as in the file, without its line
    end) and ``well_formed`` (as many fields as the header).
    """
    recs = files.select(F.col(id_col), *carried, _records(F.col(content_col)).alias("__recs"))
    body = recs.select(
        id_col,
        *carried,
        split_fields(F.try_element_at("__recs", F.lit(1))).alias("header"),
        F.filter(F.slice("__recs", 2, F.greatest(F.size("__recs") - 1, F.lit(0))), lambda r: r != "").alias("__body"),
    )
    # Files without records are left out only here: a filter on the files would split every text a second time.
    rows = body.select(id_col, *carried, "header", F.posexplode_outer("__body").alias("__pos", "raw_text")).where(F.col("raw_text").isNotNull())
    return rows.select(
        id_col,
        *carried,
        (F.col("__pos") + 1).cast("int").alias("record_no"),
        "header",
        split_fields(F.col("raw_text")).alias("fields"),
        "raw_text",
    ).withColumn("well_formed", F.size("fields") == F.size("header"))


def file_summaries(files: DataFrame, id_col: str = "file_id", content_col: str = "content") -> DataFrame:
    """Per file: header, number of non-blank records and number of blank lines after the header."""
    recs = files.select(F.col(id_col), _records(F.col(content_col)).alias("__recs"))
    tail = F.slice("__recs", 2, F.greatest(F.size("__recs") - 1, F.lit(0)))
    return recs.select(
        id_col,
        split_fields(F.try_element_at("__recs", F.lit(1))).alias("header"),
        F.size(F.filter(tail, lambda r: r != "")).cast("long").alias("records"),
        F.size(F.filter(tail, lambda r: r == "")).cast("long").alias("blank_lines"),
    )


def _first_record(content: Column) -> Column:
    """The header line of a text, found with a match anchored at its start (the rest is not scanned)."""
    text = F.regexp_replace(content, f"^{BOM}", "")
    return F.regexp_extract(text, "\\A" + RECORD_PATTERN, 1)


def headers(files: DataFrame, id_col: str = "file_id", content_col: str = "content") -> DataFrame:
    """(id, position, raw_name) for each header name of each file."""
    body = F.regexp_replace(F.col(content_col), f"^{BOM}", "")
    # An empty text has no header line at all.
    first = files.where(F.length(body) > 0).select(F.col(id_col), _first_record(F.col(content_col)).alias("__first"))
    return first.select(id_col, F.posexplode(split_fields(F.col("__first"))).alias("__pos", "raw_name")).select(
        id_col, (F.col("__pos") + 1).cast("int").alias("position"), F.coalesce("raw_name", F.lit("")).alias("raw_name")
    )


def header_name_maps(hdrs: DataFrame, id_col: str = "file_id") -> DataFrame:
    """Standardized names per file, collisions inside one header told apart.

    Each header is one small group handled by ``applyInPandas`` with the same
    naming rules used for DataFrame columns.
    """
    id_type = hdrs.schema[id_col].dataType.simpleString()
    ship_library(hdrs.sparkSession)

    def resolve(pdf):
        pdf = pdf.sort_values("position")
        pdf["standardized_name"] = resolve_names([str(x) for x in pdf["raw_name"]])
        return pdf[[id_col, "position", "raw_name", "standardized_name"]]

    schema = f"{id_col} {id_type}, position int, raw_name string, standardized_name string"
    return hdrs.groupBy(id_col).applyInPandas(resolve, schema=schema)


def standardized_name_column(raw: Column) -> Column:
    """The standardized form of each raw name, without collision suffixes (a vectorized UDF)."""

    from pyspark.sql import SparkSession

    ship_library(SparkSession.getActiveSession())

    @F.pandas_udf(T.StringType())
    def _std(names):
        return names.map(lambda n: None if n is None else standardize_name(n))

    return _std(raw)


def column_names(maps: DataFrame, id_col: str = "file_id") -> DataFrame:
    """(id, names): the standardized names of each file's columns, in order, from :func:`header_name_maps`."""
    ordered = F.array_sort(F.collect_list(F.struct("position", "standardized_name")))
    return maps.groupBy(id_col).agg(ordered["standardized_name"].alias("names"))


def unify_records(records: DataFrame, columns: list[str], id_col: str = "file_id") -> tuple[DataFrame, DataFrame]:
    """Well-formed records under the standardized ``names`` of their file's columns, and the malformed ones.

    Returns (unified, quarantine).  ``unified`` has ``id_col``, ``record_no``
    and one text column per name in ``columns`` (NULL where a file lacks the
    column); ``quarantine`` has the records whose field count differs from
    their header's.
    """
    # The map is a column of its own, so that a record is split once and not for every column.
    good = records.where("well_formed").select(id_col, "record_no", F.map_from_arrays("names", "fields").alias("__by_name"))
    unified = good.select(id_col, "record_no", *[F.try_element_at("__by_name", F.lit(c)).alias(c) for c in columns])
    quarantine = records.where(~F.col("well_formed")).select(
        id_col,
        "record_no",
        F.size("fields").cast("int").alias("field_count"),
        F.size("header").cast("int").alias("expected_count"),
        "raw_text",
    )
    return unified, quarantine


def unify_extracts(files: DataFrame, columns: list[str], id_col: str = "file_id") -> tuple[DataFrame, DataFrame]:
    """The records of all files as :func:`unify_records` returns them."""
    names = column_names(header_name_maps(headers(files, id_col), id_col), id_col)
    # Joined to the files, not to their records, of which one file may have most.
    return unify_records(parse_extracts(files.join(names, on=id_col), id_col, carried=("names",)), columns, id_col)


def convert_types(df: DataFrame, schema: T.StructType, keep_text: set[str] = frozenset()) -> DataFrame:
    """Text columns converted to the types of same-named fields of ``schema``; text that does not
    convert becomes NULL.  Columns in ``keep_text`` and columns ``schema`` lacks stay as they are.
    """
    types = {f.name: f.dataType for f in schema.fields}
    out = []
    for c in df.columns:
        t = types.get(c)
        if t is None or c in keep_text or isinstance(t, T.StringType):
            out.append(F.col(c))
        else:
            out.append(F.col(c).try_cast(t).alias(c))
    return df.select(*out)
