"""DuckDB SQL restating the per-instrument and per-series analytics."""

from bullion.plans.marts_sql import CURRENT_BARS, CURRENT_SERIES, STAGING

BAR_HISTORY_MERGE = "WITH " + CURRENT_BARS + """
SELECT source_id, day, Open, High, Low, Close, Volume, Dividends, ingested_at FROM current_bars
"""

MONTHLY_BARS_BY_SOURCE = "WITH " + CURRENT_BARS + """
SELECT source_id, CAST(date_trunc('month', day) AS DATE) AS month,
       avg(CASE WHEN isnan(Close) THEN NULL ELSE Close END) AS avg_close,
       CAST(sum(Volume) AS BIGINT) AS total_volume, count(*) AS bars
FROM current_bars GROUP BY 1, 2
"""

YEARLY_BARS_BY_SOURCE = "WITH " + CURRENT_BARS + """
SELECT source_id, CAST(year(day) AS INTEGER) AS year,
       avg(CASE WHEN isnan(Close) THEN NULL ELSE Close END) AS avg_close,
       CAST(sum(Volume) AS BIGINT) AS total_volume, count(*) AS bars
FROM current_bars GROUP BY 1, 2
"""

# Per-source monthly closes joined with one monthly series, rolling correlation per source.
INSTRUMENT_RATE_CORRELATION = "WITH " + STAGING + """,
closes AS (
  SELECT source_id, CAST(date_trunc('month', day) AS DATE) AS month,
         avg(CASE WHEN isnan(Close) THEN NULL ELSE Close END) AS avg_close
  FROM current_bars GROUP BY 1, 2
),
j AS (SELECT c.source_id, c.month, c.avg_close, r.avg_rate FROM closes c JOIN rate_month r USING (month)
      WHERE c.avg_close IS NOT NULL),
w AS (SELECT *, corr(avg_close, avg_rate) OVER (PARTITION BY source_id ORDER BY month
                 ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS c FROM j)
SELECT source_id, month, avg_close, avg_rate, greatest(-1.0, least(1.0, c)) AS corr
FROM w WHERE c IS NOT NULL AND NOT isnan(c)
"""

GOLD_CROSS_CORRELATION = "WITH " + STAGING + """,
closes AS (
  SELECT source_id, CAST(date_trunc('month', day) AS DATE) AS month,
         avg(CASE WHEN isnan(Close) THEN NULL ELSE Close END) AS avg_close
  FROM current_bars WHERE source_id <> 'AUX=F' GROUP BY 1, 2
),
j AS (SELECT c.source_id, c.month, c.avg_close, p.avg_price AS avg_gold FROM closes c JOIN price_month p USING (month)
      WHERE c.avg_close IS NOT NULL),
w AS (SELECT *, corr(avg_close, avg_gold) OVER (PARTITION BY source_id ORDER BY month
                 ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS c FROM j)
SELECT source_id, month, avg_close, avg_gold, greatest(-1.0, least(1.0, c)) AS corr
FROM w WHERE c IS NOT NULL AND NOT isnan(c)
"""

PRICE_RATE_CORRELATION_BY_AREA = "WITH " + STAGING + """,
rates AS (
  SELECT s.source_id, m.area, s.period_date AS month, avg(s.value) AS avg_rate
  FROM current_series s JOIN source_manifest m ON m.source_id = s.source_id
  WHERE m.measure = 'real_rate' AND s.frequency = 'monthly' AND s.value IS NOT NULL AND NOT isnan(s.value)
  GROUP BY 1, 2, 3
),
j AS (SELECT r.source_id, r.area, r.month, p.avg_price, r.avg_rate FROM rates r JOIN price_month p USING (month)),
w AS (SELECT *, corr(avg_price, avg_rate) OVER (PARTITION BY source_id ORDER BY month
                 ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS c FROM j)
SELECT source_id, area, month, avg_price, avg_rate, greatest(-1.0, least(1.0, c)) AS corr
FROM w WHERE c IS NOT NULL AND NOT isnan(c)
"""

RESERVES_BY_AREA = "WITH " + CURRENT_SERIES + """
SELECT s.source_id, m.area, max(s.frequency) AS frequency, s.period_date AS observation_date,
       sum(s.value * CAST(1000000 AS DOUBLE) / CAST(32150.7 AS DOUBLE)) AS reserves_tonnes
FROM current_series s JOIN source_manifest m ON m.source_id = s.source_id
WHERE m.measure = 'reserves' AND s.value IS NOT NULL AND NOT isnan(s.value)
GROUP BY s.source_id, m.area, s.period_date
"""

GOLD_PRICE_IN_CURRENCIES = "WITH " + STAGING + """,
fx AS (
  SELECT s.source_id, m.area, CAST(date_trunc('month', s.period_date) AS DATE) AS month, avg(s.value) AS avg_usd_per_unit
  FROM current_series s JOIN source_manifest m ON m.source_id = s.source_id
  WHERE m.measure = 'fx' AND s.frequency = 'monthly' AND s.value IS NOT NULL AND NOT isnan(s.value)
  GROUP BY 1, 2, 3
)
SELECT f.source_id, f.area, f.month, p.avg_price AS avg_gold_price_usd, f.avg_usd_per_unit,
       CASE WHEN f.avg_usd_per_unit = 0 THEN NULL ELSE p.avg_price / f.avg_usd_per_unit END AS gold_price_local
FROM fx f JOIN price_month p USING (month)
"""

LATEST_VALUES_BY_SOURCE = "WITH " + CURRENT_BARS + """,
ok AS (SELECT * FROM current_bars WHERE Close IS NOT NULL AND NOT isnan(Close)),
last_day AS (SELECT source_id, max(day) AS last_day FROM ok GROUP BY 1)
SELECT o.source_id, l.last_day, max(o.Close) AS last_close
FROM ok o JOIN last_day l ON o.source_id = l.source_id AND o.day = l.last_day
GROUP BY o.source_id, l.last_day
"""

LATEST_CHANGE_BY_SOURCE = "WITH " + CURRENT_BARS + """,
ok AS (
  SELECT source_id, day, Close,
         row_number() OVER (PARTITION BY source_id ORDER BY day DESC, Close DESC) AS rn,
         count(*) OVER (PARTITION BY source_id) AS n
  FROM current_bars WHERE Close IS NOT NULL AND NOT isnan(Close)
)
SELECT a.source_id, a.day AS last_day, a.Close AS last_close,
       CASE WHEN a.n = 1 THEN 0.0 WHEN b.Close = 0 THEN NULL ELSE 100 * (a.Close - b.Close) / b.Close END AS change_pct
FROM ok a LEFT JOIN ok b ON a.source_id = b.source_id AND b.rn = 2
WHERE a.rn = 1
"""

LATEST_VALUES_BY_SERIES = "WITH " + CURRENT_SERIES + """,
ok AS (SELECT * FROM current_series WHERE value IS NOT NULL AND NOT isnan(value)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY period_date DESC, value DESC) AS rn FROM ok)
SELECT source_id, frequency, period_date AS last_period, value AS last_value FROM ranked WHERE rn = 1
"""

BAR_REVISIONS = """
WITH ok AS (
  SELECT source_id, CAST(substr(Date, 1, 10) AS DATE) AS day, ingested_at, Close
  FROM price_bars WHERE Close IS NOT NULL AND NOT isnan(Close)
),
g AS (
  SELECT source_id, day, count(DISTINCT ingested_at) AS fetches, count(DISTINCT Close) AS distinct_closes,
         min(ingested_at) AS first_fetch, max(ingested_at) AS last_fetch
  FROM ok GROUP BY 1, 2 HAVING count(DISTINCT Close) > 1
)
SELECT g.source_id, g.day, g.fetches, g.distinct_closes,
       g.first_fetch, (SELECT min(Close) FROM ok WHERE ok.source_id = g.source_id AND ok.day = g.day
                       AND ok.ingested_at = g.first_fetch) AS first_close,
       g.last_fetch, (SELECT max(Close) FROM ok WHERE ok.source_id = g.source_id AND ok.day = g.day
                      AND ok.ingested_at = g.last_fetch) AS last_close
FROM g
"""

MACRO_SERIES_REVISIONS = """
WITH ok AS (
  SELECT source_id,
    CASE
      WHEN regexp_matches(period, '^[0-9]{4}-Q[1-4]$')
        THEN make_date(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 7, 1) AS INTEGER) * 3 - 2, 1)
      WHEN regexp_matches(period, '^[0-9]{4}-[0-9]{2}$')
        THEN make_date(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 6, 2) AS INTEGER), 1)
      WHEN regexp_matches(period, '^[0-9]{4}$') THEN make_date(CAST(period AS INTEGER), 1, 1)
    END AS period, ingested_at, value
  FROM macro_observations WHERE value IS NOT NULL AND NOT isnan(value)
),
g AS (
  SELECT source_id, period, count(DISTINCT ingested_at) AS fetches, count(DISTINCT value) AS distinct_values,
         min(ingested_at) AS first_fetch, max(ingested_at) AS last_fetch
  FROM ok GROUP BY 1, 2 HAVING count(DISTINCT value) > 1
)
SELECT g.source_id, g.period, g.fetches, g.distinct_values,
       g.first_fetch, (SELECT min(value) FROM ok WHERE ok.source_id = g.source_id AND ok.period = g.period
                       AND ok.ingested_at = g.first_fetch) AS first_value,
       g.last_fetch, (SELECT max(value) FROM ok WHERE ok.source_id = g.source_id AND ok.period = g.period
                      AND ok.ingested_at = g.last_fetch) AS last_value
FROM g
"""

BAR_QUALITY_BY_SOURCE = "WITH " + CURRENT_BARS + """,
per_day AS (SELECT source_id, day, count(*) AS n FROM current_bars GROUP BY 1, 2)
SELECT c.source_id, count(*) AS rows,
       count(*) FILTER (WHERE c.Close IS NULL OR isnan(c.Close)) AS missing_close,
       count(*) FILTER (WHERE c.Close < 0) AS negative_close,
       (SELECT count(*) FROM per_day d WHERE d.source_id = c.source_id AND d.n > 1) AS duplicate_days,
       min(c.day) AS first_day, max(c.day) AS last_day
FROM current_bars c GROUP BY c.source_id
"""

SERIES_QUALITY_BY_SOURCE = "WITH " + CURRENT_SERIES + """,
per_period AS (SELECT source_id, period_date, count(*) AS n FROM current_series GROUP BY 1, 2)
SELECT c.source_id, count(*) AS rows,
       count(*) FILTER (WHERE c.value IS NULL OR isnan(c.value)) AS missing_values,
       count(*) FILTER (WHERE c.value < 0) AS negative_values,
       (SELECT count(*) FROM per_period d WHERE d.source_id = c.source_id AND d.n > 1) AS duplicate_periods,
       min(c.period_date) AS first_period, max(c.period_date) AS last_period
FROM current_series c GROUP BY c.source_id
"""

STATEMENTS = {
    "bar_history_merge": BAR_HISTORY_MERGE,
    "incremental_bar_upsert": BAR_HISTORY_MERGE,
    "stream_bar_merge": BAR_HISTORY_MERGE,
    "monthly_bars_by_source": MONTHLY_BARS_BY_SOURCE,
    "yearly_bars_by_source": YEARLY_BARS_BY_SOURCE,
    "instrument_rate_correlation": INSTRUMENT_RATE_CORRELATION,
    "gold_cross_correlation": GOLD_CROSS_CORRELATION,
    "price_rate_correlation_by_area": PRICE_RATE_CORRELATION_BY_AREA,
    "reserves_by_area": RESERVES_BY_AREA,
    "gold_price_in_currencies": GOLD_PRICE_IN_CURRENCIES,
    "latest_values_by_source": LATEST_VALUES_BY_SOURCE,
    "latest_change_by_source": LATEST_CHANGE_BY_SOURCE,
    "latest_values_by_series": LATEST_VALUES_BY_SERIES,
    "bar_revisions": BAR_REVISIONS,
    "macro_series_revisions": MACRO_SERIES_REVISIONS,
    "bar_quality_by_source": BAR_QUALITY_BY_SOURCE,
    "series_quality_by_source": SERIES_QUALITY_BY_SOURCE,
}
