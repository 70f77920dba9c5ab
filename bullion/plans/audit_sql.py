"""DuckDB SQL restating the landing audit and landing jobs."""

from bullion.plans.marts_sql import CURRENT_BARS, CURRENT_SERIES

FETCHES = """
fetches AS (
  SELECT source_id, ingested_at, sum(n) AS landed_rows FROM (
    SELECT source_id, ingested_at, count(*) AS n FROM price_bars GROUP BY 1, 2
    UNION ALL
    SELECT source_id, ingested_at, count(*) AS n FROM macro_observations GROUP BY 1, 2
  ) GROUP BY 1, 2
)"""

INGEST_HEALTH = """
SELECT count(*) FILTER (WHERE status = 'FAILED') AS failed_jobs,
       count(*) FILTER (WHERE status = 'FAILED') = 0 AS healthy
FROM ingest_log
"""

INGEST_HISTORY = "SELECT * FROM ingest_log ORDER BY last_updated DESC"

LANDING_AUDIT_ROWS = "WITH " + FETCHES + """
SELECT f.source_id, m.target_table, f.ingested_at AS fetched_at, f.landed_rows AS row_count,
       'SUCCESS' AS status, CAST(NULL AS VARCHAR) AS error_message
FROM fetches f LEFT JOIN source_manifest m USING (source_id)
"""

SOURCE_HEALTH = "WITH " + FETCHES + """,
latest AS (
  SELECT source_id, status,
         row_number() OVER (PARTITION BY source_id ORDER BY last_updated DESC, (status = 'FAILED') DESC) AS rn
  FROM ingest_log
),
logs AS (
  SELECT source_id, count(*) AS attempts, count(*) FILTER (WHERE status = 'FAILED') AS failures
  FROM ingest_log GROUP BY 1
)
SELECT m.source_id, m.target_table, m.kind,
       (SELECT count(*) FROM fetches f WHERE f.source_id = m.source_id) > 0 AS landed,
       (SELECT max(ingested_at) FROM fetches f WHERE f.source_id = m.source_id) AS last_fetch,
       coalesce(l.attempts, 0) AS attempts, coalesce(l.failures, 0) AS failures,
       (SELECT status FROM latest WHERE latest.source_id = m.source_id AND rn = 1) AS last_status
FROM source_manifest m LEFT JOIN logs l USING (source_id)
"""

MISSING_SOURCES = """
WITH missing AS (
  SELECT source_id, target_table, kind FROM source_manifest m
  WHERE (kind = 'bars' AND source_id NOT IN (SELECT source_id FROM price_bars))
     OR (kind = 'series' AND source_id NOT IN (SELECT source_id FROM macro_observations))
)
SELECT m.source_id, m.target_table, m.kind,
       (SELECT count(*) FROM ingest_log l WHERE l.source_id = m.source_id AND l.status = 'FAILED') AS failed_attempts,
       (SELECT error_message FROM ingest_log l WHERE l.source_id = m.source_id AND l.status = 'FAILED'
        ORDER BY last_updated DESC, error_message DESC LIMIT 1) AS last_error
FROM missing m
"""

# A fetch's log row: the SUCCESS row with the smallest last_updated in [fetch, next fetch).
AUDIT_RECONCILIATION = "WITH " + FETCHES + """,
bounded AS (
  SELECT *, lead(ingested_at) OVER (PARTITION BY source_id ORDER BY ingested_at) AS next_fetch FROM fetches
),
logs AS (SELECT DISTINCT * FROM ingest_log WHERE status = 'SUCCESS'),
candidates AS (
  SELECT b.source_id, b.ingested_at, b.landed_rows, l.last_updated, l.row_count,
         row_number() OVER (PARTITION BY b.source_id, b.ingested_at ORDER BY l.last_updated, l.row_count) AS rn
  FROM bounded b JOIN logs l
    ON l.source_id = b.source_id AND l.last_updated >= b.ingested_at
   AND (b.next_fetch IS NULL OR l.last_updated < b.next_fetch)
),
matched AS (SELECT * FROM candidates WHERE rn = 1)
SELECT f.source_id, f.ingested_at AS fetched_at, m.last_updated AS logged_at, f.landed_rows,
       m.row_count AS logged_rows,
       CASE WHEN m.last_updated IS NULL THEN 'missing_log' ELSE 'count_mismatch' END AS issue
FROM fetches f LEFT JOIN matched m USING (source_id, ingested_at)
WHERE m.last_updated IS NULL OR m.row_count IS DISTINCT FROM f.landed_rows
UNION ALL
SELECT l.source_id, CAST(NULL AS TIMESTAMP) AS fetched_at, l.last_updated AS logged_at,
       CAST(NULL AS BIGINT) AS landed_rows, l.row_count AS logged_rows, 'orphan_log' AS issue
FROM logs l
WHERE NOT EXISTS (SELECT 1 FROM matched m WHERE m.source_id = l.source_id AND m.last_updated = l.last_updated
                  AND m.row_count IS NOT DISTINCT FROM l.row_count)
"""

INGEST_DAILY_BARS = """
SELECT b.source_id, m.target_table, CAST(substr(b.Date, 1, 10) AS DATE) AS Date,
       b.Open, b.High, b.Low, b.Close, b.Volume, b.Dividends, b.ingested_at
FROM price_bars b LEFT JOIN source_manifest m USING (source_id)
"""

INGEST_MACRO_SERIES = "WITH " + CURRENT_SERIES + """
SELECT s.source_id, m.target_table, s.period_date AS period, s.value, s.ingested_at
FROM current_series s LEFT JOIN source_manifest m USING (source_id)
"""

STATEMENTS = {
    "ingest_health": INGEST_HEALTH,
    "ingest_history": INGEST_HISTORY,
    "landing_audit_rows": LANDING_AUDIT_ROWS,
    "source_health": SOURCE_HEALTH,
    "missing_sources": MISSING_SOURCES,
    "audit_reconciliation": AUDIT_RECONCILIATION,
    "ingest_daily_bars": INGEST_DAILY_BARS,
    "ingest_macro_series": INGEST_MACRO_SERIES,
}


# Landing snapshots: merged bars of listed bar sources, latest fetch of listed series.
SNAPSHOT_WRITE = "WITH " + CURRENT_BARS + "," + CURRENT_SERIES + """
SELECT m.target_table, b.source_id, max(b.ingested_at) AS fetched_at, count(*) AS rows
FROM current_bars b JOIN source_manifest m ON m.source_id = b.source_id AND m.kind = 'bars'
GROUP BY m.target_table, b.source_id
UNION ALL
SELECT m.target_table, s.source_id, max(s.ingested_at) AS fetched_at, count(*) AS rows
FROM current_series s JOIN source_manifest m ON m.source_id = s.source_id AND m.kind = 'series'
GROUP BY m.target_table, s.source_id
"""

SNAPSHOT_SCAN = "WITH " + CURRENT_BARS + """
SELECT source_id, day, Open, High, Low, Close, Volume, Dividends, ingested_at FROM current_bars
WHERE source_id = (SELECT source_id FROM source_manifest WHERE target_table = 'gold_prices_api')
"""

STATEMENTS.update({"snapshot_write": SNAPSHOT_WRITE, "snapshot_scan": SNAPSHOT_SCAN})

STREAM_INGEST_HEALTH = """
WITH latest AS (
  SELECT source_id, status,
         row_number() OVER (PARTITION BY source_id ORDER BY last_updated DESC, (status = 'FAILED') DESC) AS rn
  FROM ingest_log
)
SELECT l.source_id, count(*) AS attempts, count(*) FILTER (WHERE l.status = 'FAILED') AS failures,
       max(l.last_updated) FILTER (WHERE l.status = 'SUCCESS') AS last_success,
       (SELECT status FROM latest WHERE latest.source_id = l.source_id AND rn = 1) AS last_status
FROM ingest_log l GROUP BY l.source_id
"""

STATEMENTS.update({"stream_ingest_health": STREAM_INGEST_HEALTH})
