"""DuckDB SQL restating the staging models and analytical tables.

Written independently of the DataFrame code: each statement reads the raw
feed views and spells out the merge, the latest-fetch rule and the model.
"""

# Current bars: per source and bar day, the rows of the latest fetch carrying the day.
CURRENT_BARS = """
bars AS (
  SELECT *, CAST(substr(Date, 1, 10) AS DATE) AS day FROM price_bars
),
current_bars AS (
  SELECT * FROM bars QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source_id, day)
)"""

# Latest-fetch series rows with period labels turned into first days.
CURRENT_SERIES = """
series_latest AS (
  SELECT * FROM macro_observations
  QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source_id)
),
current_series AS (
  SELECT *,
    CASE
      WHEN regexp_matches(period, '^[0-9]{4}-Q[1-4]$')
        THEN make_date(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 7, 1) AS INTEGER) * 3 - 2, 1)
      WHEN regexp_matches(period, '^[0-9]{4}-[0-9]{2}$')
        THEN make_date(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 6, 2) AS INTEGER), 1)
      WHEN regexp_matches(period, '^[0-9]{4}$')
        THEN make_date(CAST(period AS INTEGER), 1, 1)
    END AS period_date
  FROM series_latest
)"""

STAGING = CURRENT_BARS + "," + CURRENT_SERIES + """,
stg_prices AS (
  SELECT day AS price_date, 'USD' AS currency, Close AS price_usd_per_oz,
         Close * CAST(32150.7 AS DOUBLE) AS price_usd_per_ton
  FROM current_bars WHERE source_id = 'AUX=F' AND Close IS NOT NULL AND NOT isnan(Close)
),
stg_real_rates AS (
  SELECT period_date AS observation_date, value AS real_rate_10y
  FROM current_series WHERE source_id = 'FRX/H15/M.RR10Y.TIPS' AND value IS NOT NULL AND NOT isnan(value)
),
stg_reserves AS (
  SELECT period_date AS observation_date, value * CAST(1000000 AS DOUBLE) AS gold_reserves_ozt,
         value * CAST(1000000 AS DOUBLE) / CAST(32150.7 AS DOUBLE) AS gold_reserves_tonnes
  FROM current_series WHERE source_id = 'XMF/IFS/M.W00.GOLDRES_MOZ' AND value IS NOT NULL AND NOT isnan(value)
),
stg_fx AS (
  SELECT period_date AS observation_date, value AS usd_per_eur
  FROM current_series WHERE source_id = 'ECX/EXR/M.USD.EUR.SP' AND value IS NOT NULL AND NOT isnan(value)
),
price_month AS (
  SELECT CAST(date_trunc('month', price_date) AS DATE) AS month,
         avg(price_usd_per_oz) AS avg_price, avg(price_usd_per_ton) AS avg_price_ton
  FROM stg_prices GROUP BY 1
),
rate_month AS (
  SELECT CAST(date_trunc('month', observation_date) AS DATE) AS month, avg(real_rate_10y) AS avg_rate
  FROM stg_real_rates GROUP BY 1
),
joined AS (
  SELECT p.month, p.avg_price, r.avg_rate FROM price_month p JOIN rate_month r USING (month)
),
corr_all AS (
  SELECT month, avg_price, avg_rate,
         corr(avg_price, avg_rate) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS c
  FROM joined
),
correlation AS (
  SELECT month, avg_price, avg_rate, greatest(-1.0, least(1.0, c)) AS rolling_corr_12m
  FROM corr_all WHERE c IS NOT NULL AND NOT isnan(c)
),
summary AS (
  SELECT p.month, p.avg_price AS avg_gold_price_usd, p.avg_price_ton AS avg_gold_price_usd_ton,
         r.total AS total_gold_reserves_tonnes, f.avg_fx AS avg_fx_usd_eur, c.rolling_corr_12m,
         CASE WHEN f.avg_fx IS NULL OR f.avg_fx = 0 THEN NULL ELSE p.avg_price / f.avg_fx END AS gold_price_eur
  FROM price_month p
  LEFT JOIN (SELECT CAST(date_trunc('month', observation_date) AS DATE) AS month, sum(gold_reserves_tonnes) AS total
             FROM stg_reserves GROUP BY 1) r USING (month)
  LEFT JOIN (SELECT CAST(date_trunc('month', observation_date) AS DATE) AS month, avg(usd_per_eur) AS avg_fx
             FROM stg_fx GROUP BY 1) f USING (month)
  LEFT JOIN correlation c USING (month)
)"""

PRICE_RATE_CORRELATION = "WITH " + STAGING + """
SELECT month, avg_price, avg_rate, rolling_corr_12m FROM correlation
"""

MARKET_SUMMARY = "WITH " + STAGING + """
SELECT * FROM summary
"""

VALUATION = """,
kept AS (
  SELECT *, CASE WHEN avg_fx_usd_eur = 0 THEN NULL ELSE 1.0 / avg_fx_usd_eur END AS e
  FROM summary
  WHERE rolling_corr_12m IS NOT NULL AND avg_fx_usd_eur IS NOT NULL AND total_gold_reserves_tonnes IS NOT NULL
),
bounds AS (
  SELECT min(total_gold_reserves_tonnes) AS lo_r, max(total_gold_reserves_tonnes) AS hi_r,
         min(e) AS lo_e, max(e) AS hi_e FROM kept
),
scored AS (
  SELECT month, avg_gold_price_usd,
    100 * (0.4 * CASE WHEN hi_r = lo_r THEN 0.5 ELSE (total_gold_reserves_tonnes - lo_r) / (hi_r - lo_r) END
         + 0.3 * CASE WHEN e IS NULL OR hi_e = lo_e THEN 0.5 ELSE (e - lo_e) / (hi_e - lo_e) END
         + 0.3 * (1 - rolling_corr_12m) / 2) AS valuation_score
  FROM kept, bounds
),
valuation AS (
  SELECT month, avg_gold_price_usd, valuation_score FROM scored
  WHERE valuation_score IS NOT NULL AND NOT isnan(valuation_score)
)"""

VALUATION_INDEX = "WITH " + STAGING + VALUATION + """
SELECT * FROM valuation
"""

# Headline numbers: the last two prices in (date, price) order, and the latest
# non-NULL value of each other metric, each 0 when there is none.
KPI = """,
last_two AS (
  SELECT price_usd_per_oz AS p,
         row_number() OVER (ORDER BY price_date DESC, price_usd_per_oz DESC) AS rn
  FROM stg_prices
),
price AS (
  SELECT max(CASE WHEN rn = 1 THEN p END) AS last_p, max(CASE WHEN rn = 2 THEN p END) AS prev_p,
         count(*) AS n
  FROM last_two WHERE rn <= 2
),
kpi AS (
  SELECT coalesce(last_p, 0.0) AS latest_price,
         CASE WHEN n < 2 THEN 0.0 WHEN prev_p = 0 THEN NULL ELSE 100.0 * (last_p - prev_p) / prev_p END
           AS change_pct,
         coalesce((SELECT rolling_corr_12m FROM summary WHERE rolling_corr_12m IS NOT NULL
                   ORDER BY month DESC LIMIT 1), 0.0) AS latest_correlation,
         coalesce((SELECT valuation_score FROM valuation ORDER BY month DESC LIMIT 1), 0.0) AS latest_score,
         coalesce((SELECT total_gold_reserves_tonnes FROM summary WHERE total_gold_reserves_tonnes IS NOT NULL
                   ORDER BY month DESC LIMIT 1), 0.0) AS latest_reserves
  FROM price
)"""

KPI_SNAPSHOT = "WITH " + STAGING + VALUATION + KPI + """
SELECT * FROM kpi
"""


def _text(value: str, decimals: int, separators: bool) -> str:
    """Display text rounded half away from zero on the decimal value; NULL stays NULL."""
    spec = ("," if separators else "") + f".{decimals}f"
    rounded = f"CAST(round(CAST({value} AS DECIMAL(38, 10)), {decimals}) AS DOUBLE)"
    return f"CASE WHEN {value} IS NULL THEN NULL ELSE format('{{:{spec}}}', {rounded}) END"


KPI_LABELS = "WITH " + STAGING + VALUATION + KPI + f"""
SELECT '$' || {_text("latest_price", 2, True)} AS price_text,
       {_text("change_pct", 1, False)} || '%' AS change_text,
       {_text("latest_correlation", 2, False)} AS correlation_text,
       {_text("latest_score", 1, False)} AS score_text,
       {_text("latest_reserves", 0, True)} AS reserves_text
FROM kpi
"""

STATEMENTS = {
    "price_rate_correlation": PRICE_RATE_CORRELATION,
    "market_summary": MARKET_SUMMARY,
    "valuation_index": VALUATION_INDEX,
    "kpi_snapshot": KPI_SNAPSHOT,
    "kpi_labels": KPI_LABELS,
}

# Bar-based staging models and the driver table.
DRIVERS = STAGING + """,
stg_dxy AS (
  SELECT day AS market_date, CASE WHEN isnan(Close) THEN NULL ELSE Close END AS dxy_close
  FROM current_bars WHERE source_id = 'USDX.IDX'
),
stg_sp500 AS (
  SELECT day AS market_date, CASE WHEN isnan(Close) THEN NULL ELSE Close END AS sp500_close
  FROM current_bars WHERE source_id = '^SPQ'
),
stg_yield_10y AS (
  SELECT day AS market_date, CASE WHEN isnan(Close) THEN NULL ELSE Close END AS yield_10y
  FROM current_bars WHERE source_id = '^TNY'
),
stg_etf_flows AS (
  SELECT day AS flow_date, 'GLDX' AS ticker, CAST(Volume AS DOUBLE) AS flow_tonnes,
         CASE WHEN isnan(Close) THEN NULL ELSE Close END AS flow_usd_mn
  FROM current_bars WHERE source_id = 'GLDX'
),
stg_mining AS (
  SELECT CAST(y AS INTEGER) AS production_year, 'WORLD' AS region_or_country,
         CAST(3500 + 20 * (y - 2010) AS DOUBLE) AS production_tonnes
  FROM range(2010, 2027) t(y)
),
drivers AS (
  SELECT p.month AS market_month, p.avg_price AS gold_price_usd, e.total AS total_etf_flow_usd_mn,
         d.avg_dxy, y.avg_y AS avg_yield_10y
  FROM price_month p
  LEFT JOIN (SELECT CAST(date_trunc('month', flow_date) AS DATE) AS month, sum(flow_usd_mn) AS total
             FROM stg_etf_flows GROUP BY 1) e USING (month)
  LEFT JOIN (SELECT CAST(date_trunc('month', market_date) AS DATE) AS month, avg(dxy_close) AS avg_dxy
             FROM stg_dxy GROUP BY 1) d USING (month)
  LEFT JOIN (SELECT CAST(date_trunc('month', market_date) AS DATE) AS month, avg(yield_10y) AS avg_y
             FROM stg_yield_10y GROUP BY 1) y USING (month)
),
mining_price AS (
  SELECT m.market_year, m.total AS total_mining_production_tonnes, p.avg_p AS avg_gold_price_usd
  FROM (SELECT production_year AS market_year, sum(production_tonnes) AS total FROM stg_mining GROUP BY 1) m
  JOIN (SELECT CAST(year(price_date) AS INTEGER) AS market_year, avg(price_usd_per_oz) AS avg_p
        FROM stg_prices GROUP BY 1) p USING (market_year)
)"""

KEPT = """,
kept AS (
  SELECT *, CASE WHEN avg_fx_usd_eur = 0 THEN NULL ELSE 1.0 / avg_fx_usd_eur END AS e
  FROM summary
  WHERE rolling_corr_12m IS NOT NULL AND avg_fx_usd_eur IS NOT NULL AND total_gold_reserves_tonnes IS NOT NULL
)"""


# Quarterly demand: a repeatable fill per quarter that has a price.
DEMAND = """
SELECT q AS quarter_date, 'Total Demand' AS demand_category,
       1100 + 100 * CAST(('0x' || substr(md5('42|' || strftime(q, '%Y-%m-%d')), 1, 8)) AS BIGINT)
             / CAST(4294967296 AS DOUBLE) AS demand_tonnes
FROM (SELECT DISTINCT CAST(date_trunc('quarter', price_date) AS DATE) AS q FROM stg_prices)"""


def _select(body: str) -> str:
    return "WITH " + DRIVERS + "\n" + body


STATEMENTS.update({
    "stg_prices": _select("SELECT price_date, currency, price_usd_per_oz, price_usd_per_ton FROM stg_prices"),
    "stg_real_rates": _select(
        "SELECT observation_date, real_rate_10y, 'FRX/H15/M.RR10Y.TIPS' AS source FROM stg_real_rates"),
    "stg_reserves": _select(
        "SELECT observation_date, gold_reserves_ozt, gold_reserves_tonnes, 'XMF/IFS/M.W00.GOLDRES_MOZ' AS source "
        "FROM stg_reserves"),
    "stg_fx": _select("SELECT observation_date, usd_per_eur, 'ECX/EXR/M.USD.EUR.SP' AS source FROM stg_fx"),
    "stg_dxy": _select("SELECT * FROM stg_dxy"),
    "stg_sp500": _select("SELECT * FROM stg_sp500"),
    "stg_yield_10y": _select("SELECT * FROM stg_yield_10y"),
    "stg_etf_flows": _select("SELECT * FROM stg_etf_flows"),
    "stg_demand": _select(DEMAND),
    "market_drivers": _select("SELECT * FROM drivers"),
    "mining_vs_price": _select("SELECT * FROM mining_price"),
    "rolling_moments": _select("""
SELECT month,
  count(*) OVER w AS n, sum(avg_price) OVER w AS sum_x, sum(avg_rate) OVER w AS sum_y,
  sum(avg_price * avg_price) OVER w AS sum_xx, sum(avg_rate * avg_rate) OVER w AS sum_yy,
  sum(avg_price * avg_rate) OVER w AS sum_xy
FROM joined WINDOW w AS (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)"""),
    "valuation_bounds": "WITH " + DRIVERS + KEPT + """
SELECT min(total_gold_reserves_tonnes) AS min_res, max(total_gold_reserves_tonnes) AS max_res,
       min(e) AS min_eur, max(e) AS max_eur FROM kept""",
    "valid_rows": _select("""
SELECT * FROM summary
WHERE rolling_corr_12m IS NOT NULL AND NOT isnan(rolling_corr_12m)
  AND avg_fx_usd_eur IS NOT NULL AND NOT isnan(avg_fx_usd_eur)
  AND total_gold_reserves_tonnes IS NOT NULL AND NOT isnan(total_gold_reserves_tonnes)"""),
    "dashboard_range": _select(
        "SELECT * FROM summary WHERE month BETWEEN DATE '2020-01-15' AND DATE '2024-06-30' ORDER BY month"),
    "ordered_series": _select("SELECT * FROM drivers ORDER BY market_month DESC"),
    "period_spine": _select("SELECT DISTINCT CAST(date_trunc('month', price_date) AS DATE) AS month FROM stg_prices"),
    "date_bounds": _select("SELECT min(price_date) AS min_date, max(price_date) AS max_date FROM stg_prices"),
    "since_filter": _select("""
SELECT 'etf' AS series, market_month, total_etf_flow_usd_mn AS value FROM drivers WHERE market_month >= DATE '2005-01-01'
UNION ALL
SELECT 'dxy' AS series, market_month, avg_dxy AS value FROM drivers WHERE market_month >= DATE '1971-01-01'"""),
})

STATEMENTS.update({
    "table_replace": MARKET_SUMMARY,
    "partitioned_summary_write": MARKET_SUMMARY,
})
