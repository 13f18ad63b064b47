"""DuckDB statements that state what some jobs return, used to test them.

Views are named after the input tables. A point is valid when both
coordinates are finite numbers within range; cells are not computable in
SQL, so these statements cover the jobs that need none.
"""

VALID_POINT = ("latitude IS NOT NULL AND longitude IS NOT NULL AND isfinite(latitude) AND isfinite(longitude) "
               "AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")

BRONZE_ROW_COUNTS = f"""
SELECT count(*) AS rows_read,
       count(*) FILTER (WHERE {VALID_POINT}) AS rows_kept,
       count(*) FILTER (WHERE NOT coalesce({VALID_POINT}, false)) AS rows_dropped,
       count(*) FILTER (WHERE {VALID_POINT} AND highway IS NULL) AS null_highway_kept
FROM observations
"""

INGEST_LAG_BY_BATCH = """
SELECT batch_id, count(*) AS rows, count(DISTINCT obs_id) AS distinct_obs,
       min(captured_at) AS min_captured_at, max(captured_at) AS max_captured_at,
       max(epoch_us(ingested_at) - epoch_us(captured_at)) / 3600000000.0 AS max_lag_hours,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(captured_at) > 86400000000) AS late_rows
FROM observations GROUP BY batch_id
"""

DUPLICATE_OBSERVATIONS = """
SELECT obs_id, ingested_at, count(*) AS copies
FROM observations GROUP BY obs_id, ingested_at HAVING count(*) > 1
"""

LATEST_OBSERVATION_VERSIONS = """
SELECT DISTINCT ON (obs_id) * FROM observations ORDER BY obs_id, ingested_at DESC
"""

DISTINCT_QUESTION_TEXTS = r"""
WITH n AS (
  SELECT query_id, asked_at,
         trim(regexp_replace(lower(query_text),
              '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+',
              ' ', 'g')) AS t
  FROM questions)
SELECT t AS normalized_text, count(*) AS questions, min(query_id) AS first_query_id, min(asked_at) AS first_asked_at
FROM n WHERE t IS NOT NULL AND t <> '' GROUP BY t
"""

ORACLES = {
    "bronze_row_counts": BRONZE_ROW_COUNTS,
    "distinct_question_texts": DISTINCT_QUESTION_TEXTS,
    "ingest_lag_by_batch": INGEST_LAG_BY_BATCH,
    "duplicate_observations": DUPLICATE_OBSERVATIONS,
    "latest_observation_versions": LATEST_OBSERVATION_VERSIONS,
}
