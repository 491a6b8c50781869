"""DuckDB SQL that states what some jobs return, over the landed tables registered as views.

Used by the tests as an independent statement of the result for jobs whose output follows from
plain relational steps.
"""

# Valid-JSON manifests decoded into ordered entries (string elements only).
PARSE_MANIFEST = """
WITH j AS (
  SELECT request_id, TRY_CAST(input1 AS JSON) AS doc FROM run_requests
), ok AS (
  SELECT request_id, doc FROM j
  WHERE doc IS NOT NULL AND json_type(doc) = 'ARRAY' AND json_array_length(doc) > 0
), e AS (
  SELECT request_id, doc, unnest(generate_series(0, CAST(json_array_length(doc) AS BIGINT) - 1)) AS i FROM ok
), t AS (
  SELECT request_id, i, json_extract(doc, '$[' || i || ']') AS v FROM e
), bad AS (
  SELECT DISTINCT request_id FROM t WHERE json_type(v) <> 'VARCHAR'
)
SELECT request_id, CAST(i AS INTEGER) AS pos, json_extract_string(v, '$') AS entry
FROM t WHERE request_id NOT IN (SELECT request_id FROM bad)
"""

# The landed responses that carry an error object.
ERROR_RESPONSES = """
SELECT DISTINCT 'metadata' AS source, request_id, item_id, CAST(NULL AS VARCHAR) AS sheet_name,
       json_extract_string(body, '$.error.code') AS code
FROM item_metadata WHERE json_valid(body) AND json_extract(body, '$.error') IS NOT NULL
UNION ALL
SELECT DISTINCT 'listing', request_id, item_id, NULL, json_extract_string(body, '$.error.code')
FROM sheet_listings WHERE json_valid(body) AND json_extract(body, '$.error') IS NOT NULL
UNION ALL
SELECT DISTINCT 'range', request_id, item_id, sheet_name, json_extract_string(body, '$.error.code')
FROM sheet_ranges WHERE json_valid(body) AND json_extract(body, '$.error') IS NOT NULL
"""

# Stored price table read back.
SCAN_PRICE_TABLE = """
SELECT GenevaSycode, CUSIP, ISIN, IDC, PD, AvgBrokerPX, AGMark, Action, Reason, Type, DateAsOf
FROM price_store
"""

# Row counts of the stored tables before any run.
TABLE_TOTALS = """
SELECT 'prices' AS "table", count(*) AS Total FROM price_store
UNION ALL SELECT 'traders', count(*) FROM trader_store
UNION ALL SELECT 'exclusions', count(*) FROM exclusion_store
"""

# Manifest entries split on the literal '->': exactly two parts split cleanly.
SPLIT_MANIFEST_ENTRIES = (
    "WITH entries AS (" + PARSE_MANIFEST + """)
SELECT request_id, pos,
       CASE WHEN len(string_split(entry, '->')) = 2 THEN string_split(entry, '->')[1] ELSE entry END AS file_name,
       CASE WHEN len(string_split(entry, '->')) = 2 THEN string_split(entry, '->')[2] END AS item_id,
       len(string_split(entry, '->')) = 2 AS ok
FROM entries
"""
)

# One file per run and name (runs whose every entry splits): last id, first position, route.
ROUTE_FILES = (
    "WITH split AS (" + SPLIT_MANIFEST_ENTRIES + """),
clean_runs AS (SELECT request_id FROM split GROUP BY request_id HAVING bool_and(ok))
SELECT request_id, file_name, arg_max(item_id, pos) AS item_id, CAST(min(pos) AS INTEGER) AS pos,
       CASE WHEN starts_with(file_name, 'lookup') THEN 'lookup'
            WHEN starts_with(file_name, 'RMBS') THEN 'workbook' ELSE 'csv' END AS route
FROM split WHERE request_id IN (SELECT request_id FROM clean_runs)
GROUP BY request_id, file_name
"""
)

LATEST_ITEM_PER_NAME = "SELECT request_id, file_name, item_id, pos FROM (" + ROUTE_FILES + ")"

# Per run, the lookup file listed first.
FIRST_LOOKUP_FILE = (
    "SELECT request_id, arg_min(file_name, pos) AS file_name, arg_min(item_id, pos) AS item_id FROM ("
    + ROUTE_FILES
    + ") WHERE route = 'lookup' GROUP BY request_id"
)

# Type of each workbook-route file: text after '- ', cut at the next '- ', then at '.xlsx'.
TYPE_FROM_WORKBOOK_NAME = """
WITH f AS (SELECT request_id, file_name,
  split_part(split_part(split_part(file_name, '- ', 2), '- ', 1), '.xlsx', 1) AS raw
  FROM (""" + ROUTE_FILES + """) WHERE route = 'workbook')
SELECT request_id, file_name,
       CASE WHEN raw <> '' THEN upper(substr(raw, 1, 1)) || lower(substr(raw, 2)) END AS type,
       raw <> '' AS ok
FROM f
"""

# Type of each csv-route file: text after 'Price', cut at the next 'Price', then at '.csv'.
TYPE_FROM_CSV_NAME = """
WITH f AS (SELECT request_id, file_name,
  split_part(split_part(split_part(file_name, 'Price', 2), 'Price', 1), '.csv', 1) AS raw
  FROM (""" + ROUTE_FILES + """) WHERE route = 'csv')
SELECT request_id, file_name,
       CASE WHEN raw <> '' THEN upper(substr(raw, 1, 1)) || lower(substr(raw, 2)) END AS type,
       raw <> '' AS ok
FROM f
"""

# Download address of each metadata response that has one.
RESOLVE_DOWNLOADS = """
SELECT DISTINCT request_id, item_id, json_extract_string(body, '$."@microsoft.graph.downloadUrl"') AS download_url
FROM item_metadata
WHERE json_valid(body) AND json_extract_string(body, '$."@microsoft.graph.downloadUrl"') IS NOT NULL
"""

# Every listing's sheets in workbook order.
LIST_SHEETS = """
WITH l AS (SELECT DISTINCT request_id, item_id, body FROM sheet_listings
           WHERE json_valid(body) AND json_type(json_extract(body, '$.value')) = 'ARRAY'
             AND json_extract(body, '$.error') IS NULL)
SELECT request_id, item_id, CAST(i AS INTEGER) AS sheet_pos,
       json_extract_string(body, '$.value[' || i || '].name') AS sheet_name
FROM (SELECT request_id, item_id, body,
             unnest(generate_series(0, CAST(json_array_length(json_extract(body, '$.value')) AS BIGINT) - 1)) AS i FROM l)
"""

# Responses fetched more than an hour after their run was requested.
LATE_LANDINGS = """
WITH r AS (
  SELECT DISTINCT 'metadata' AS source, request_id, item_id, CAST(NULL AS VARCHAR) AS sheet_name, fetched_at FROM item_metadata
  UNION ALL SELECT DISTINCT 'listing', request_id, item_id, NULL, fetched_at FROM sheet_listings
  UNION ALL SELECT DISTINCT 'range', request_id, item_id, sheet_name, fetched_at FROM sheet_ranges
  UNION ALL SELECT DISTINCT 'csv', request_id, item_id, NULL, fetched_at FROM csv_files
)
SELECT source, r.request_id, item_id, sheet_name,
       CAST(floor((epoch_us(fetched_at) - epoch_us(q.requested_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM r JOIN run_requests q USING (request_id)
WHERE epoch_us(fetched_at) - epoch_us(q.requested_at) > CAST(3600 AS BIGINT) * 1000000
"""

# Files of routed runs with their Type (NULL when the name yields none).
_TYPED_FILES = (
    "WITH rf AS (" + ROUTE_FILES + """), raw AS (
  SELECT *, CASE route
      WHEN 'workbook' THEN split_part(split_part(split_part(file_name, '- ', 2), '- ', 1), '.xlsx', 1)
      WHEN 'csv' THEN split_part(split_part(split_part(file_name, 'Price', 2), 'Price', 1), '.csv', 1)
    END AS raw_type
  FROM rf)
SELECT *, CASE WHEN raw_type <> '' THEN upper(substr(raw_type, 1, 1)) || lower(substr(raw_type, 2)) END AS type
FROM raw
"""
)

# Per routed run: distinct files of each route.
RUN_FILE_SUMMARY = (
    "SELECT request_id, CAST(count(DISTINCT file_name) FILTER (WHERE route = 'lookup') AS INTEGER) AS n_lookup, "
    "CAST(count(DISTINCT file_name) FILTER (WHERE route = 'workbook') AS INTEGER) AS n_workbook, "
    "CAST(count(DISTINCT file_name) FILTER (WHERE route = 'csv') AS INTEGER) AS n_csv FROM ("
    + ROUTE_FILES
    + ") GROUP BY request_id"
)

# Document-service address of every needed response.
REQUEST_LOCATIONS = (
    "SELECT DISTINCT request_id, item_id, 'listing' AS kind, "
    "'https://docs.example.test/v1.0/drive/items/' || item_id || '/workbook/worksheets/' AS location FROM ("
    + FIRST_LOOKUP_FILE
    + ") UNION ALL SELECT DISTINCT request_id, item_id, 'range', "
    "'https://docs.example.test/v1.0/drive/items/' || item_id || '/workbook/worksheets/Pricing/usedRange' FROM ("
    + ROUTE_FILES
    + ") WHERE route = 'workbook' UNION ALL SELECT DISTINCT request_id, item_id, 'metadata', "
    "'https://docs.example.test/v1.0/drive/items/' || item_id FROM ("
    + ROUTE_FILES
    + ") WHERE route = 'csv'"
)

# Per run and usable Type: whether a CSV file has it.
TOUCHED_TYPES = (
    "SELECT request_id, type, bool_or(route = 'csv') AS from_csv FROM ("
    + _TYPED_FILES
    + ") WHERE route IN ('workbook', 'csv') AND type IS NOT NULL GROUP BY request_id, type"
)

# Price-route files whose name yields no Type.
TYPE_NAME_ERRORS = (
    "SELECT request_id, file_name, route FROM (" + _TYPED_FILES + ") WHERE route IN ('workbook', 'csv') AND type IS NULL"
)

# Extension routing of the reduced files.
ROUTE_BY_EXTENSION = (
    "SELECT request_id, file_name, CASE WHEN ends_with(file_name, '.xlsx') THEN 'workbook' ELSE 'csv' END AS route FROM ("
    + ROUTE_FILES
    + ")"
)

# Workbook-route files across runs.
FILES_FOR_ROUTE = "SELECT request_id, file_name, item_id, pos FROM (" + ROUTE_FILES + ") WHERE route = 'workbook'"

# Distinct raw type texts and their capitalised form.
CAPITALIZE_TYPE = (
    "SELECT DISTINCT raw_type AS raw, upper(substr(raw_type, 1, 1)) || lower(substr(raw_type, 2)) AS type FROM ("
    + _TYPED_FILES
    + ") WHERE raw_type IS NOT NULL AND raw_type <> ''"
)

QUERIES = {
    "parse_manifest": PARSE_MANIFEST,
    "split_manifest_entries": SPLIT_MANIFEST_ENTRIES,
    "route_files": ROUTE_FILES,
    "latest_item_per_name": LATEST_ITEM_PER_NAME,
    "first_lookup_file": FIRST_LOOKUP_FILE,
    "type_from_workbook_name": TYPE_FROM_WORKBOOK_NAME,
    "type_from_csv_name": TYPE_FROM_CSV_NAME,
    "resolve_downloads": RESOLVE_DOWNLOADS,
    "list_sheets": LIST_SHEETS,
    "late_landings": LATE_LANDINGS,
    "run_file_summary": RUN_FILE_SUMMARY,
    "request_locations": REQUEST_LOCATIONS,
    "touched_types": TOUCHED_TYPES,
    "type_name_errors": TYPE_NAME_ERRORS,
    "route_by_extension": ROUTE_BY_EXTENSION,
    "files_for_route": FILES_FOR_ROUTE,
    "capitalize_type": CAPITALIZE_TYPE,
    "error_responses": ERROR_RESPONSES,
    "scan_price_table": SCAN_PRICE_TABLE,
    "table_totals": TABLE_TOTALS,
}
