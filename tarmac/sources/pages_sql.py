"""Reference SQL (DuckDB dialect) for the feed-page jobs, over a view named ``feed_pages``.

Each page gives records once, as first landed; a poll fails when any landing of its pages is
not a JSON object or carries a non-empty error object.
"""

_PAGES = """
landed AS (
  SELECT *, row_number() OVER (PARTITION BY poll_id, direction, page_offset ORDER BY fetched_at, body) AS landing
  FROM feed_pages
),
firsts AS (
  SELECT poll_id, direction, page_offset, fetched_at, body,
    coalesce(TRY(json_valid(body) AND json_type(body) = 'OBJECT'), false) AS is_object, landing
  FROM landed
),
flagged AS (
  SELECT *,
    is_object AND coalesce(TRY(json_type(body, '$.error') = 'OBJECT' AND len(json_keys(body, '$.error')) > 0), false)
      AS error_page
  FROM firsts
),
polls AS (
  SELECT poll_id, bool_or(NOT is_object OR error_page) AS failed FROM flagged GROUP BY poll_id
)
"""

_RECORDS = f"""
{_PAGES},
good AS (SELECT f.* FROM flagged f JOIN polls p USING (poll_id) WHERE NOT p.failed AND landing = 1),
recs AS (
  SELECT poll_id, direction, page_offset, CAST(i AS INTEGER) AS position,
    json_extract(body, '$.data[' || CAST(i AS VARCHAR) || ']') AS r
  FROM good, range(CAST(coalesce(TRY(json_array_length(body, '$.data')), 0) AS BIGINT)) t(i)
),
records AS (
  SELECT poll_id, direction, page_offset, position,
    json_extract_string(r, '$.flight.iata') AS flight_iata,
    json_extract_string(r, '$.airline.name') AS airline_name,
    json_extract_string(r, '$.departure.iata') AS dep_iata,
    json_extract_string(r, '$.departure.scheduled') AS dep_scheduled,
    json_extract_string(r, '$.departure.actual') AS dep_actual,
    json_extract_string(r, '$.arrival.iata') AS arr_iata,
    json_extract_string(r, '$.arrival.scheduled') AS arr_scheduled,
    json_extract_string(r, '$.arrival.actual') AS arr_actual,
    json_extract_string(r, '$.flight_status') AS flight_status,
    json_extract_string(r, '$.flight_date') AS flight_date
  FROM recs
)
"""

READ_PAGES_SQL = f"WITH {_RECORDS} SELECT * FROM records"

SELECT_FEED_SQL = f"""
WITH {_RECORDS}
SELECT * FROM records WHERE arr_iata = 'BLR' AND flight_date = '2023-12-03'
"""

MERGE_FEEDS_SQL = f"""
WITH {_RECORDS},
ordered AS (
  SELECT *, row_number() OVER (
    PARTITION BY poll_id, coalesce(flight_iata, ''), coalesce(dep_scheduled, ''), coalesce(arr_iata, ''),
                 coalesce(flight_status, '')
    ORDER BY CASE direction WHEN 'dep' THEN 0 WHEN 'arr' THEN 1 ELSE 2 END, page_offset, position) AS k
  FROM records
)
SELECT poll_id, direction, page_offset, position, flight_iata, airline_name, dep_iata, dep_scheduled, dep_actual,
  arr_iata, arr_scheduled, arr_actual, flight_status, flight_date
FROM ordered WHERE k = 1
"""

FAILED_POLLS_SQL = f"""
WITH {_PAGES},
errors AS (
  SELECT poll_id, json_extract_string(body, '$.error.code') AS code, json_extract_string(body, '$.error.message') AS msg,
    row_number() OVER (PARTITION BY poll_id
                       ORDER BY CASE direction WHEN 'dep' THEN 0 WHEN 'arr' THEN 1 ELSE 2 END, page_offset, landing) AS k
  FROM flagged WHERE error_page
)
SELECT p.poll_id,
  CASE WHEN bool_or(f.error_page) THEN 'error' ELSE 'unparsable' END AS reason,
  any_value(e.code) AS error_code, any_value(e.msg) AS error_message,
  count(DISTINCT (f.direction, f.page_offset)) AS pages, min(f.fetched_at) AS first_fetched_at
FROM polls p JOIN flagged f USING (poll_id) LEFT JOIN errors e ON e.poll_id = p.poll_id AND e.k = 1
WHERE p.failed
GROUP BY p.poll_id
"""
