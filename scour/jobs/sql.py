"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state exactly.

Each constant computes the same rows as the job of the same purpose, over
the tables registered as views under their own names (``permits``,
``cleaning_rules``, ``status_updates``, ``branch_permits``).  Tests compare the Spark jobs with
these queries; they are not used by the jobs themselves.
"""

from __future__ import annotations

# The raw permit table's columns and types, in table order.
PERMIT_COLUMNS = [
    ("permit_number", "string"), ("permit_type", "int"), ("permit_type_definition", "string"),
    ("permit_creation_date", "string"), ("block", "string"), ("lot", "string"), ("street_number", "int"),
    ("street_number_suffix", "string"), ("street_name", "string"), ("street_suffix", "string"), ("unit", "int"),
    ("unit_suffix", "string"), ("description", "string"), ("current_status", "string"),
    ("current_status_date", "string"), ("filed_date", "string"), ("issued_date", "string"),
    ("completed_date", "string"), ("first_construction_document_date", "string"),
    ("structural_notification", "string"), ("number_of_existing_stories", "double"),
    ("number_of_proposed_stories", "double"), ("voluntary_soft_story_retrofit", "string"),
    ("fire_only_permit", "string"), ("permit_expiration_date", "string"), ("estimated_cost", "double"),
    ("revised_cost", "double"), ("existing_use", "string"), ("existing_units", "int"), ("proposed_use", "string"),
    ("proposed_units", "int"), ("plansets", "int"), ("tidf_compliance", "string"),
    ("existing_construction_type", "int"), ("existing_construction_type_description", "string"),
    ("proposed_construction_type", "int"), ("proposed_construction_type_description", "string"),
    ("site_permit", "string"), ("supervisor_district", "int"), ("neighborhoods_analysis_boundaries", "string"),
    ("zipcode", "int"), ("location", "string"), ("record_id", "bigint"), ("approved_date", "string"),
    ("application_submission_method", "string"), ("point_source", "string"), ("existing_occupancy", "string"),
    ("proposed_occupancy", "string"),
]

# Columns the shipped rule set drops, fills with constants and fills by mode.
SHIPPED_DROPS = [
    "street_number_suffix", "unit_suffix", "site_permit", "unit", "first_construction_document_date",
    "structural_notification", "voluntary_soft_story_retrofit", "fire_only_permit", "tidf_compliance",
]
SHIPPED_CONSTANTS = [
    ("completed_date", "Ongoing"), ("application_submission_method", "Unknown"),
    ("neighborhoods_analysis_boundaries", "Unknown"), ("location", "Unknown"), ("point_source", "Unknown"),
]
SHIPPED_MODE_COLUMNS = [
    "permit_type_definition", "street_suffix", "existing_construction_type_description",
    "proposed_construction_type_description", "supervisor_district", "zipcode", "existing_use", "proposed_use",
    "existing_occupancy", "proposed_occupancy", "number_of_existing_stories", "number_of_proposed_stories",
]


def _text(col: str) -> str:
    return f"CAST({col} AS VARCHAR)"


DISTINCT_PERMIT_ROWS = "SELECT DISTINCT * FROM permits"

PERMIT_DUPLICATE_COUNTS = """
SELECT CAST((SELECT count(*) FROM permits) - count(*) AS BIGINT) AS duplicates_removed,
       CAST(count(*) AS BIGINT) AS unique_rows_kept
FROM (SELECT DISTINCT * FROM permits)
"""

REPEATED_PERMIT_ROWS = "SELECT *, CAST(count(*) AS BIGINT) AS copies FROM permits GROUP BY ALL HAVING count(*) >= 2"

PERMITS_WITH_RECORD_ID = "SELECT * FROM permits WHERE record_id IS NOT NULL"

PERMITS_WITHOUT_SHIPPED_DROPS = f"SELECT * EXCLUDE ({', '.join(SHIPPED_DROPS)}) FROM permits"

PERMITS_COLUMNS_SORTED = f"SELECT {', '.join(sorted(c for c, _ in PERMIT_COLUMNS))} FROM permits"

PERMITS_WITH_SHIPPED_CONSTANTS = (
    "SELECT * REPLACE ("
    + ", ".join(f"coalesce({c}, '{v}') AS {c}" for c, v in SHIPPED_CONSTANTS)
    + ") FROM permits"
)

PERMIT_MISSING_VALUES = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if t == "double" else "")
    + ") AS BIGINT) AS missing FROM permits"
    for i, (c, t) in enumerate(PERMIT_COLUMNS)
)

MODE_COLUMN_VALUE_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {_text(c)} AS value, CAST(count(*) AS BIGINT) AS occurrences FROM permits GROUP BY {c}"
    for c in SHIPPED_MODE_COLUMNS
)

MODE_COLUMN_TOP_VALUES = f"""
WITH counts AS ({MODE_COLUMN_VALUE_COUNTS}),
levels AS (
  SELECT column_name, occurrences, rank() OVER (PARTITION BY column_name ORDER BY occurrences DESC) AS rank
  FROM (SELECT DISTINCT column_name, occurrences FROM counts WHERE value IS NOT NULL)
)
SELECT c.column_name, c.value, c.occurrences, CAST(l.rank AS INTEGER) AS rank
FROM counts c JOIN levels l USING (column_name, occurrences)
WHERE c.value IS NOT NULL AND l.rank <= 3
"""

RULE_COLUMNS_MISSING_FROM_PERMITS = """
SELECT DISTINCT rule_set, column_name FROM cleaning_rules
WHERE column_name NOT IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'permits')
"""

RECORDS_WITH_CONFLICTING_VERSIONS = """
WITH rows AS (SELECT *, count(*) AS n FROM permits WHERE record_id IS NOT NULL GROUP BY ALL)
SELECT record_id, CAST(count(*) AS BIGINT) AS distinct_versions, CAST(sum(n) AS BIGINT) AS total_rows,
       list_sort(list_distinct(list(current_status) FILTER (WHERE current_status IS NOT NULL))) AS statuses
FROM rows GROUP BY record_id HAVING count(*) >= 2
"""

BUSIEST_PARCELS = """
WITH parcels AS (
  SELECT block, lot,
         CAST(count(DISTINCT regexp_replace(permit_number, '^\\s+|\\s+$', '', 'g')) AS BIGINT) AS permits,
         CAST(count(DISTINCT record_id) AS BIGINT) AS records
  FROM permits GROUP BY block, lot
), ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY permits DESC) AS INTEGER) AS rank FROM parcels
)
SELECT block, lot, permits, records, rank FROM ranked WHERE rank <= 20
"""

DISTINCT_UPDATES = "SELECT * FROM status_updates QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1"

ORPHAN_UPDATES = f"""
WITH u AS ({DISTINCT_UPDATES})
SELECT update_id, record_id, permit_number,
       CASE WHEN record_id IS NULL THEN 'no_record_id' ELSE 'unknown_record' END AS reason
FROM u
WHERE record_id IS NULL OR record_id NOT IN (SELECT record_id FROM permits WHERE record_id IS NOT NULL)
"""

STATUS_HISTORY = f"""
WITH u AS ({DISTINCT_UPDATES})
SELECT record_id,
       CAST(row_number() OVER w AS INTEGER) AS seq,
       update_id,
       lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS status,
       event_time,
       (epoch_us(lead(event_time) OVER w) - epoch_us(event_time)) / 3600000000.0 AS hours_in_status
FROM u WHERE record_id IS NOT NULL
WINDOW w AS (PARTITION BY record_id ORDER BY event_time, update_id)
"""

UPDATES_BEHIND_DAY_WATERMARK = f"""
WITH u AS ({DISTINCT_UPDATES}),
per AS (SELECT received_at, max(event_time) AS m FROM u GROUP BY received_at),
prior AS (SELECT received_at, max(m) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM per)
SELECT u.update_id, u.record_id, u.event_time, u.received_at,
       CAST(floor((epoch_us(p.prior_max) - epoch_us(u.event_time)) / 1000000) AS BIGINT) AS behind_seconds
FROM u JOIN prior p USING (received_at)
WHERE p.prior_max IS NOT NULL AND epoch_us(p.prior_max) - epoch_us(u.event_time) > 86400000000
"""

LATE_UPDATES_PER_EVENT_DAY = f"""
WITH u AS ({DISTINCT_UPDATES})
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_day,
       CAST(count(*) AS BIGINT) AS updates,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 86400000000) AS BIGINT) AS late_updates,
       CAST(max(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM u GROUP BY 1
"""

DAILY_STATUS_COUNTS = f"""
WITH u AS ({DISTINCT_UPDATES})
SELECT make_timestamp(CAST(floor(epoch_us(event_time) / 86400000000) AS BIGINT) * 86400000000) AS window_start,
       lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS status,
       CAST(count(*) AS BIGINT) AS updates
FROM u GROUP BY ALL
"""

LATEST_STATUS_PER_RECORD = f"""
WITH u AS ({DISTINCT_UPDATES} ), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY event_time DESC, update_id DESC) AS r,
         count(*) OVER (PARTITION BY record_id) AS seen
  FROM u WHERE record_id IS NOT NULL
)
SELECT record_id, update_id, event_time, lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS status,
       CAST(seen AS BIGINT) AS updates_seen
FROM ranked WHERE r = 1
"""

NULL_DROPS_OF_SHIPPED_CLEANING = """
SELECT 'record_id' AS column_name, CAST(count(*) AS BIGINT) AS rows_dropped
FROM (SELECT DISTINCT * FROM permits) WHERE record_id IS NULL HAVING count(*) > 0
"""

SHIPPED_CLEANING_RECONCILIATION = """
WITH d AS (SELECT DISTINCT * FROM permits)
SELECT CAST((SELECT count(*) FROM permits) AS BIGINT) AS initial_rows,
       CAST((SELECT count(*) FROM permits) - (SELECT count(*) FROM d) AS BIGINT) AS duplicates_removed,
       CAST((SELECT count(*) FROM d WHERE record_id IS NULL) AS BIGINT) AS rows_dropped_for_nulls,
       CAST((SELECT count(*) FROM d WHERE record_id IS NOT NULL) AS BIGINT) AS final_rows,
       true AS balanced
"""

_NORMALIZED = ", ".join(
    f"lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) AS {c}" if t == "string" else c for c, t in PERMIT_COLUMNS
)
_ALL = ", ".join(c for c, _ in PERMIT_COLUMNS)

ROWS_EQUAL_AFTER_CASE_AND_EDGE_SPACE_FOLDING = f"""
WITH raw AS (SELECT *, count(*) AS n FROM permits GROUP BY ALL),
folded AS (SELECT {_NORMALIZED}, n FROM raw)
SELECT record_id, permit_number, CAST(count(*) AS BIGINT) AS raw_variants, CAST(sum(n) AS BIGINT) AS rows
FROM folded GROUP BY {_ALL} HAVING count(*) >= 2
"""

PERMITS_CSV_ROUND_TRIP = (
    "SELECT * REPLACE ("
    + ", ".join(f"nullif({c}, '') AS {c}" for c, t in PERMIT_COLUMNS if t == "string")
    + ") FROM permits"
)

# The accepted date layouts, in priority order (as in scour.functions.dates).
DATE_LAYOUTS = [
    "%Y-%m-%d", "%Y/%m/%d", "%Y-%m-%dT%H:%M:%S", "%Y/%m/%dT%H:%M:%S", "%Y/%m/%d %I:%M:%S %p",
    "%m/%d/%Y", "%m/%d/%y", "%d/%m/%Y", "%d/%m/%y", "%d-%m-%Y", "%d-%m-%y", "%Y.%m.%d", "%Y.%m.%d %H:%M:%S",
]
_RE2_PIECES = {
    "Y": "([0-9]{4})", "y": "([0-9]{2})", "m": "(1[0-2]|0?[1-9])", "d": "(3[01]|[12][0-9]|0?[1-9]| [1-9])",
    "H": "(?:2[0-3]|[01]?[0-9])", "I": "(?:1[0-2]|0?[1-9])", "M": "(?:[0-5]?[0-9])", "S": "(?:[0-5]?[0-9])",
    "p": "(?:AM|PM)",
}


def _re2_layout(fmt: str) -> tuple[str, dict[str, int]]:
    out, groups, i = [], {}, 0
    while i < len(fmt):
        if fmt[i] == "%":
            code = fmt[i + 1]
            if code in "Yymd":
                groups[code] = len(groups) + 1
            out.append(_RE2_PIECES[code])
            i += 2
        elif fmt[i] == " ":
            out.append("\\s+")
            i += 1
        else:
            out.append("\\" + fmt[i] if fmt[i] in "./-:" else fmt[i])
            i += 1
    return "(?i)^" + "".join(out) + "$", groups


def _layout_read(col: str, fmt: str) -> str:
    """DuckDB: the date one layout reads from ``col`` (NULL when it does not read all of it)."""
    pattern, g = _re2_layout(fmt)

    def part(code):
        return f"CAST(regexp_extract({col}, '{pattern}', {g[code]}) AS INTEGER)"

    if "Y" in g:
        year = part("Y")
    else:
        year = f"(CASE WHEN {part('y')} <= 68 THEN 2000 ELSE 1900 END + {part('y')})"
    day = f"CAST(trim(regexp_extract({col}, '{pattern}', {g['d']})) AS INTEGER)"
    text = f"printf('%04d-%02d-%02d', {year}, {part('m')}, {day})"
    return f"CASE WHEN regexp_full_match({col}, '{pattern}') AND {year} > 0 THEN TRY_CAST({text} AS DATE) END"


def date_read(col: str) -> str:
    """DuckDB: the first layout that reads all of ``col`` wins; otherwise NULL."""
    return "coalesce(" + ", ".join(_layout_read(col, f) for f in DATE_LAYOUTS) + ")"


def date_layout_number(col: str) -> str:
    """DuckDB: number of the first layout that reads ``col`` (0 if none; NULL for NULL)."""
    whens = " ".join(f"WHEN ({_layout_read(col, f)}) IS NOT NULL THEN {i + 1}" for i, f in enumerate(DATE_LAYOUTS))
    return f"CASE WHEN {col} IS NULL THEN NULL {whens} ELSE 0 END"


SHIPPED_DATE_COLUMNS = ["permit_creation_date", "current_status_date", "issued_date", "filed_date", "approved_date"]

PERMITS_WITH_DATES_READ = (
    "SELECT * REPLACE (" + ", ".join(f"{date_read(c)} AS {c}" for c in SHIPPED_DATE_COLUMNS) + ") FROM permits"
)

DATE_LAYOUT_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({date_layout_number(c)} AS INTEGER) AS layout, CAST(count(*) AS BIGINT) AS values "
    f"FROM permits WHERE {c} IS NOT NULL GROUP BY 2"
    for c in SHIPPED_DATE_COLUMNS
)

UNREADABLE_DATE_TEXTS = "\nUNION ALL\n".join(
    f"SELECT record_id, '{c}' AS column_name, {c} AS raw_value, CAST(count(*) AS BIGINT) AS occurrences "
    f"FROM permits WHERE {c} IS NOT NULL AND {date_read(c)} IS NULL GROUP BY record_id, {c}"
    for c in SHIPPED_DATE_COLUMNS
)

DATE_READS_OF_DISTINCT_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count({date_read(c)}) AS BIGINT) AS successes, "
    f"CAST(count({c}) - count({date_read(c)}) AS BIGINT) AS errors FROM (SELECT DISTINCT * FROM permits)"
    for c in SHIPPED_DATE_COLUMNS
)

SHIPPED_MEDIAN_COLUMNS = ["estimated_cost", "revised_cost", "existing_units", "proposed_units"]


def _exact_median(col: str) -> str:
    """DuckDB: the value at ascending rank ceil(n/2) of the non-NULL, non-NaN values of ``col``."""
    keep = f"{col} IS NOT NULL" + (f" AND NOT isnan({col})" if dict(PERMIT_COLUMNS)[col] == "double" else "")
    return (
        f"(SELECT v FROM (SELECT {col} AS v, row_number() OVER (ORDER BY {col}) AS r, count(*) OVER () AS n "
        f"FROM permits WHERE {keep}) WHERE r = CAST(ceil(n / 2.0) AS BIGINT))"
    )


PERMITS_WITH_EXACT_MEDIANS = (
    "SELECT * REPLACE (" + ", ".join(f"coalesce({c}, {_exact_median(c)}) AS {c}" for c in SHIPPED_MEDIAN_COLUMNS) + ") FROM permits"
)

def _mode_of(col: str, source: str) -> str:
    """DuckDB: most frequent value of ``col`` counting NULL; NULL when NULL alone wins; ties to the smallest text."""
    return (
        f"(SELECT v FROM (SELECT {col} AS v, count(*) AS n FROM {source} GROUP BY {col}) "
        f"ORDER BY n DESC, (v IS NULL) ASC, CAST(v AS VARCHAR) ASC LIMIT 1)"
    )


def _median_of(col: str, source: str) -> str:
    keep = f"{col} IS NOT NULL" + (f" AND NOT isnan({col})" if dict(PERMIT_COLUMNS)[col] == "double" else "")
    return (
        f"(SELECT v FROM (SELECT {col} AS v, row_number() OVER (ORDER BY {col}) AS r, count(*) OVER () AS n "
        f"FROM {source} WHERE {keep}) WHERE r = CAST(ceil(n / 2.0) AS BIGINT))"
    )


_KEPT = [c for c, _ in PERMIT_COLUMNS if c not in SHIPPED_DROPS]
_FILLS = {c: f"'{v}'" for c, v in SHIPPED_CONSTANTS}
_FILLS.update({c: _median_of(c, "kept") for c in SHIPPED_MEDIAN_COLUMNS})
_FILLS.update({c: _mode_of(c, "kept") for c in SHIPPED_MODE_COLUMNS})

# Mode fills over the raw table: NULL counted, no fill when NULL alone wins, ties to the smallest text.
PERMITS_WITH_MODES = (
    "SELECT * REPLACE (" + ", ".join(f"coalesce({c}, {_mode_of(c, 'permits')}) AS {c}" for c in SHIPPED_MODE_COLUMNS) + ") FROM permits"
)

# The whole shipped cleaning with exact medians and the smallest value winning mode ties.
SHIPPED_CLEANING_EXACT = f"""
WITH dist AS (SELECT DISTINCT * FROM permits),
parsed AS (SELECT * EXCLUDE ({', '.join(SHIPPED_DROPS)}) REPLACE ({', '.join(f"{date_read(c)} AS {c}" for c in SHIPPED_DATE_COLUMNS)}) FROM dist),
kept AS (SELECT * FROM parsed WHERE record_id IS NOT NULL)
SELECT {', '.join((f"coalesce({c}, {_FILLS[c]}) AS {c}" if c in _FILLS else c) for c in sorted(_KEPT))} FROM kept
"""

# Query name -> reference SQL.
def _stripped(column: str) -> str:
    return f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"


RECORDS_PER_STATUS_AT_MONTH_END = f"""
WITH u AS (
  SELECT DISTINCT update_id, record_id, event_time, lower({_stripped('status')}) AS status
  FROM status_updates WHERE record_id IS NOT NULL AND status IS NOT NULL
), months AS (
  SELECT unnest(generate_series(date_trunc('month', min(event_time)), date_trunc('month', max(event_time)), INTERVAL 1 MONTH)) AS month FROM u
), standing AS (
  SELECT month, record_id, arg_max(status, (event_time, update_id)) AS status
  FROM months JOIN u ON event_time < month + INTERVAL 1 MONTH GROUP BY ALL
)
SELECT last_day(CAST(month AS DATE)) AS month_end, status, count(*) AS records FROM standing GROUP BY ALL
"""

PERMITS_WITH_RECOVERED_IDS = f"""
WITH candidates AS (
  SELECT {_stripped('permit_number')} AS number, min(record_id) AS found FROM status_updates
  WHERE record_id NOT IN (SELECT record_id FROM permits WHERE record_id IS NOT NULL)
  GROUP BY number HAVING count(DISTINCT record_id) = 1
)
SELECT permits.* REPLACE (coalesce(record_id, found) AS record_id)
FROM permits LEFT JOIN candidates ON number = {_stripped('permit_number')}
"""

CODES_WITH_SEVERAL_DESCRIPTIONS = f"""
WITH tables AS (
  SELECT true AS main, COLUMNS('permit_type|construction_type') FROM permits
  UNION ALL BY NAME
  SELECT false AS main, COLUMNS('permit_type|construction_type') FROM branch_permits
), pairs AS (
  {" UNION ALL ".join(
      f"SELECT main, '{code}' AS code_column, {code} AS code, lower({_stripped(text)}) AS description FROM tables"
      for code, text in [
          ("permit_type", "permit_type_definition"),
          ("existing_construction_type", "existing_construction_type_description"),
          ("proposed_construction_type", "proposed_construction_type_description"),
      ]
  )}
), uses AS (
  SELECT code_column, code, description, count(*) FILTER (main) AS in_permits, count(*) FILTER (NOT main) AS in_branch_permits
  FROM pairs WHERE code IS NOT NULL AND description <> '' GROUP BY ALL
)
SELECT * FROM uses QUALIFY count(*) OVER (PARTITION BY code_column, code) > 1
"""

# Compares every two records, so it suits small tables only.
RECORDS_UNLIKE_THEIR_SURROUNDINGS = f"""
WITH records AS (
  SELECT record_id, min(nullif(lower({_stripped('neighborhoods_analysis_boundaries')}), '')) AS neighborhood,
         min(location) FILTER (regexp_full_match(location, '\\(-?\\d+(\\.\\d+)?, -?\\d+(\\.\\d+)?\\)')) AS location
  FROM permits WHERE record_id IS NOT NULL GROUP BY record_id
), places AS (
  SELECT record_id, neighborhood, radians(CAST(regexp_extract(location, '\\((.*),', 1) AS DOUBLE)) AS lat,
         radians(CAST(regexp_extract(location, ', (.*)\\)', 1) AS DOUBLE)) AS lon
  FROM records WHERE neighborhood IS NOT NULL AND location IS NOT NULL
), near AS (
  SELECT a.record_id, a.neighborhood, b.neighborhood AS other, count(*) AS n
  FROM places a JOIN places b ON a.record_id <> b.record_id
   AND 2 * 6371000 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) <= 200
  GROUP BY ALL
), shares AS (SELECT *, CAST(sum(n) OVER (PARTITION BY record_id) AS BIGINT) AS records_around FROM near)
SELECT record_id, neighborhood, other AS usual_neighborhood, records_around, n AS agreeing
FROM shares WHERE records_around >= 10 AND n * 10 >= records_around * 9 AND other <> neighborhood
"""

ORACLES: dict[str, str] = {
    "status_counts_at_month_end": RECORDS_PER_STATUS_AT_MONTH_END,
    "recover_record_ids": PERMITS_WITH_RECOVERED_IDS,
    "dedupe_rows": DISTINCT_PERMIT_ROWS,
    "audit_duplicates": PERMIT_DUPLICATE_COUNTS,
    "duplicate_row_groups": REPEATED_PERMIT_ROWS,
    "drop_null_rows": PERMITS_WITH_RECORD_ID,
    "drop_columns": PERMITS_WITHOUT_SHIPPED_DROPS,
    "sort_columns": PERMITS_COLUMNS_SORTED,
    "impute_constant": PERMITS_WITH_SHIPPED_CONSTANTS,
    "null_profile": PERMIT_MISSING_VALUES,
    "value_frequencies": MODE_COLUMN_VALUE_COUNTS,
    "top_values_per_column": MODE_COLUMN_TOP_VALUES,
    "require_columns": RULE_COLUMNS_MISSING_FROM_PERMITS,
    "conflicting_record_versions": RECORDS_WITH_CONFLICTING_VERSIONS,
    "top_parcels_by_permits": BUSIEST_PARCELS,
    "orphan_status_updates": ORPHAN_UPDATES,
    "status_timeline": STATUS_HISTORY,
    "late_arrivals_past_watermark": UPDATES_BEHIND_DAY_WATERMARK,
    "stream_dedupe_updates": DISTINCT_UPDATES,
    "stream_late_updates": LATE_UPDATES_PER_EVENT_DAY,
    "stream_status_counts_daily": DAILY_STATUS_COUNTS,
    "stream_latest_status": LATEST_STATUS_PER_RECORD,
    "audit_null_drops": NULL_DROPS_OF_SHIPPED_CLEANING,
    "audit_reconciliation": SHIPPED_CLEANING_RECONCILIATION,
    "csv_sink": PERMITS_CSV_ROUND_TRIP,
    "normalized_duplicates": ROWS_EQUAL_AFTER_CASE_AND_EDGE_SPACE_FOLDING,
    "parse_dates": PERMITS_WITH_DATES_READ,
    "date_format_breakdown": DATE_LAYOUT_COUNTS,
    "date_parse_failures": UNREADABLE_DATE_TEXTS,
    "audit_dates": DATE_READS_OF_DISTINCT_ROWS,
    "impute_median_exact": PERMITS_WITH_EXACT_MEDIANS,
    "impute_mode": PERMITS_WITH_MODES,
}
