"""DuckDB SQL of the drift-window, PSI, profile, grid-load and filing queries.

Independent statements of what the Spark operators in ``drift``, ``load``
and ``filings`` return, with the jobs' default parameters.
"""

from __future__ import annotations

from tempora.operators.load import NORMALIZE_LOAD_SQL

_WINDOWS = """
SELECT *, CASE WHEN date BETWEEN DATE '2025-05-31' AND DATE '2025-06-30' THEN 'current'
               WHEN date BETWEEN DATE '2025-03-02' AND DATE '2025-05-30' THEN 'reference' END AS "window"
FROM actuals WHERE date BETWEEN DATE '2025-03-02' AND DATE '2025-06-30'
"""

DRIFT_WINDOWS_SQL = f"""
WITH l AS ({_WINDOWS}),
b AS (SELECT * FROM (VALUES ('reference', DATE '2025-03-02', DATE '2025-05-30'),
                            ('current', DATE '2025-05-31', DATE '2025-06-30')) t("window", start_date, end_date))
SELECT b."window", b.start_date, b.end_date, COUNT(l.date) AS n_rows, COUNT(l.date) >= 30 AS enough
FROM b LEFT JOIN l ON l."window" = b."window" GROUP BY ALL
"""

PSI_DRIFT_SQL = f"""
WITH l AS ({_WINDOWS}),
v AS (SELECT "window", 'quantity_sold' AS feature_name, CAST(quantity_sold AS DOUBLE) AS value FROM l
      UNION ALL SELECT "window", 'revenue', CAST(revenue AS DOUBLE) FROM l WHERE revenue IS NOT NULL),
e AS (SELECT feature_name, MIN(value) AS lo, MAX(value) AS hi FROM v WHERE "window" = 'reference' GROUP BY 1),
b AS (SELECT v.feature_name, v."window",
             CASE WHEN e.hi = e.lo THEN 0 ELSE least(9, greatest(0, CAST(floor((v.value - e.lo) / ((e.hi - e.lo) / 10)) AS INTEGER))) END AS bin
      FROM v JOIN e USING (feature_name)),
c AS (SELECT feature_name, bin, COUNT(*) FILTER (WHERE "window" = 'reference') AS r,
             COUNT(*) FILTER (WHERE "window" = 'current') AS c FROM b GROUP BY 1, 2),
s AS (SELECT feature_name, greatest(r / SUM(r) OVER (PARTITION BY feature_name), 1e-4) AS r,
             greatest(c / SUM(c) OVER (PARTITION BY feature_name), 1e-4) AS c FROM c)
SELECT feature_name, SUM((c - r) * ln(c / r)) AS psi FROM s GROUP BY 1
"""

QUALITY_PROFILE_SQL = f"""
WITH l AS ({_WINDOWS}),
v AS (SELECT "window", 'quantity_sold' AS column_name, CAST(quantity_sold AS DOUBLE) AS v FROM l
      UNION ALL SELECT "window", 'revenue', CAST(revenue AS DOUBLE) FROM l
      UNION ALL SELECT "window", 'is_promotion', CAST(CAST(is_promotion AS INTEGER) AS DOUBLE) FROM l)
SELECT "window", column_name, COUNT(*) AS n_rows, (COUNT(*) - COUNT(v)) / COUNT(*) AS null_rate,
       COUNT(DISTINCT v) AS n_distinct, MIN(v) AS min, MAX(v) AS max, AVG(v) AS mean, STDDEV_SAMP(v) AS std,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75
FROM v GROUP BY 1, 2
"""

LOAD_BY_REGION_SQL = f"""
WITH n AS ({NORMALIZE_LOAD_SQL}),
r AS (SELECT DISTINCT region FROM n),
t AS (SELECT DISTINCT timestamp FROM n),
g AS (SELECT t.timestamp, r.region, COALESCE(n.demand_mw, 0.0) AS mw
      FROM t CROSS JOIN r LEFT JOIN n ON n.timestamp = t.timestamp AND n.region = r.region)
SELECT timestamp, map_from_entries(list((region, mw) ORDER BY region)) AS loads, SUM(mw) AS total_mw
FROM g GROUP BY timestamp
"""

ELECTRICITY_SUMMARY_SQL = f"""
WITH n AS ({NORMALIZE_LOAD_SQL}),
o AS (SELECT MAX(timestamp) AS last_ts, MIN(timestamp) AS first_ts, round(AVG(demand_mw), 1) AS mean_mw,
             round(MAX(demand_mw), 1) AS max_mw, COUNT(*) AS n_readings FROM n),
a AS (SELECT region, MAX(demand_mw) AS peak FROM n GROUP BY region),
c AS (SELECT n.region, n.demand_mw AS cur FROM n, o WHERE n.timestamp = o.last_ts)
SELECT c.region AS area_code, COALESCE(g.area_name, c.region) AS area_name, round(c.cur, 1) AS current_mw,
       round(a.peak, 1) AS peak_mw, round(SUM(c.cur) OVER (), 1) AS latest_total_mw, o.mean_mw, o.max_mw,
       o.n_readings, o.first_ts, o.last_ts
FROM c JOIN a USING (region) CROSS JOIN o LEFT JOIN grid_areas g ON g.area_code = c.region
"""

FORECAST_LOAD_SQL = f"""
WITH n AS ({NORMALIZE_LOAD_SQL}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY timestamp DESC) AS rd,
             COUNT(*) OVER (PARTITION BY region) AS cnt FROM n),
t AS (SELECT *, CAST(least(cnt, 720) - rd AS DOUBLE) AS x FROM r WHERE rd <= 720),
s AS (SELECT region, regr_slope(demand_mw, x) AS slope, regr_intercept(demand_mw, x) AS icpt,
             arg_max(demand_mw, timestamp) AS last_mw, MAX(timestamp) AS last_ts
      FROM t GROUP BY region HAVING COUNT(*) >= 2),
res AS (SELECT t.region, sqrt(avg(power(t.demand_mw - (s.icpt + s.slope * t.x), 2))) AS sd
        FROM t JOIN s USING (region) GROUP BY t.region),
hm AS (SELECT region, hour(timestamp) AS h, AVG(demand_mw) AS hmean FROM t GROUP BY 1, 2),
eff AS (SELECT region, h, hmean - AVG(hmean) OVER (PARTITION BY region) AS effect FROM hm),
k AS (SELECT * FROM range(1, 25) k(k)),
p AS (SELECT s.region, s.last_ts + to_hours(CAST(k.k AS INTEGER)) AS timestamp,
             s.last_mw + s.slope * k.k + COALESCE(e.effect, 0) AS f, res.sd
      FROM s CROSS JOIN k JOIN res USING (region)
      LEFT JOIN eff e ON e.region = s.region AND e.h = hour(s.last_ts + to_hours(CAST(k.k AS INTEGER))))
SELECT region, timestamp, round(f, 1) AS forecast_mw, round(f - 1.645 * sd, 1) AS lower_mw,
       round(f + 1.645 * sd, 1) AS upper_mw
FROM p
"""

FLATTEN_FILINGS_SQL = """
WITH l AS (
  SELECT * FROM filing_responses
  QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, length(response) DESC, response DESC) = 1),
ok AS (SELECT ticker, response FROM l
       WHERE http_status = 200 AND json_valid(response) AND json_type(response, '$.data') = 'ARRAY'),
e AS (SELECT ticker, UNNEST(range(CAST(json_array_length(response, '$.data') AS BIGINT))) AS position, response FROM ok),
x AS (SELECT ticker, position, json_extract(response, '$.data[' || position || ']') AS el FROM e),
d AS (SELECT ticker, position,
             CASE WHEN json_exists(el, '$.filing_type') THEN json_extract_string(el, '$.filing_type')
                  WHEN json_exists(el, '$.type') THEN json_extract_string(el, '$.type') ELSE 'unknown' END AS filing_type,
             COALESCE(
               CASE WHEN json_type(el, '$.filed_at') = 'VARCHAR' AND json_extract_string(el, '$.filed_at') <> ''
                    THEN json_extract_string(el, '$.filed_at') END,
               CASE WHEN json_type(el, '$.filing_date') = 'VARCHAR' AND json_extract_string(el, '$.filing_date') <> ''
                    THEN json_extract_string(el, '$.filing_date') END,
               CASE WHEN json_type(el, '$.date') = 'VARCHAR' AND json_extract_string(el, '$.date') <> ''
                    THEN json_extract_string(el, '$.date') END) AS t
      FROM x)
SELECT ticker, CAST(position AS INTEGER) AS position, filing_type,
       COALESCE(try_strptime(trim(t), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(trim(t), '%Y-%m-%dT%H:%M:%S'),
                CASE WHEN regexp_full_match(trim(t), '\\d{4}-\\d{2}-\\d{2}') THEN CAST(TRY_CAST(trim(t) AS DATE) AS TIMESTAMP) END)
         AS filed_at
FROM d
"""

FILINGS_BY_TICKER_SQL = f"""
WITH f AS ({FLATTEN_FILINGS_SQL})
SELECT ticker, COUNT(*) AS filing_count, list_sort(list_distinct(list(filing_type))) AS filing_types
FROM f GROUP BY ticker
"""

FILING_FEATURES_SQL = f"""
WITH f AS ({FLATTEN_FILINGS_SQL})
SELECT CAST(COUNT(*) AS DOUBLE) AS filing_count, CAST(COUNT(DISTINCT ticker) AS DOUBLE) AS tickers_filed,
       MAX(filed_at) AS latest_filed_at,
       COALESCE(CAST(floor(epoch(TIMESTAMP '2025-07-01 00:00:00' - MAX(filed_at)) / 86400) AS DOUBLE), -1.0)
         AS days_since_latest
FROM f
"""

PARTITION_ACTUALS_SQL = """
SELECT actual_id, COALESCE(tenant_id, 'default') AS tenant_id, product_id, store_id, date, quantity_sold,
       revenue, is_promotion, ingested_at, CAST(year(date) AS INTEGER) AS year
FROM actuals
"""
