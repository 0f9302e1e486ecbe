"""SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each constant reads the raw tables registered as views under their own names.
"""

# Shared parsing of text dates: trimmed YYYY-MM-DD, else null.
_DATE = (
    "CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
    "THEN try_strptime(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d')::DATE END"
)


def parsed_date(col: str) -> str:
    return _DATE.format(c=col)


# Day-of-week mean forecast with hierarchical fallback, clipped at 0.
DOW_MEAN_FORECAST_SQL = f"""
WITH tr AS (
  SELECT store_nbr, family, CAST(isodow(d) - 1 AS INT) AS dow, sales
  FROM (SELECT store_nbr, family, sales, {parsed_date('date')} AS d FROM sales_history
        WHERE sales IS NOT NULL AND NOT isnan(sales)) x),
te AS (
  SELECT id, store_nbr, family, CAST(isodow(d) - 1 AS INT) AS dow
  FROM (SELECT id, store_nbr, family, {parsed_date('date')} AS d FROM sales_requests) y),
m1 AS (SELECT store_nbr, family, dow, avg(sales) AS m FROM tr WHERE dow IS NOT NULL GROUP BY ALL),
m2 AS (SELECT store_nbr, family, avg(sales) AS m FROM tr GROUP BY ALL),
m3 AS (SELECT family, dow, avg(sales) AS m FROM tr WHERE dow IS NOT NULL GROUP BY ALL),
m4 AS (SELECT family, avg(sales) AS m FROM tr GROUP BY ALL),
g AS (SELECT avg(sales) AS m FROM tr),
p AS (
  SELECT te.id, coalesce(m1.m, m2.m, m3.m, m4.m, g.m, 0.0) AS v
  FROM te
  LEFT JOIN m1 ON te.store_nbr = m1.store_nbr AND te.family = m1.family AND te.dow = m1.dow
  LEFT JOIN m2 ON te.store_nbr = m2.store_nbr AND te.family = m2.family
  LEFT JOIN m3 ON te.family = m3.family AND te.dow = m3.dow
  LEFT JOIN m4 ON te.family = m4.family
  CROSS JOIN (SELECT 1) one LEFT JOIN g ON TRUE)
SELECT id, CASE WHEN v < 0 THEN 0.0 ELSE v END AS sales FROM p
"""

# Mean sales per fallback level with the rows averaged.
HIERARCHICAL_MEANS_SQL = f"""
WITH tr AS (
  SELECT store_nbr, family, CAST(isodow(d) - 1 AS INT) AS dow, sales
  FROM (SELECT store_nbr, family, sales, {parsed_date('date')} AS d FROM sales_history
        WHERE sales IS NOT NULL AND NOT isnan(sales)) x)
SELECT 'm1' AS level, store_nbr, family, dow, avg(sales) AS mean_sales, count(*)::BIGINT AS n_rows
  FROM tr WHERE dow IS NOT NULL GROUP BY store_nbr, family, dow
UNION ALL SELECT 'm2', store_nbr, family, NULL, avg(sales), count(*)::BIGINT FROM tr GROUP BY store_nbr, family
UNION ALL SELECT 'm3', NULL, family, dow, avg(sales), count(*)::BIGINT FROM tr WHERE dow IS NOT NULL GROUP BY family, dow
UNION ALL SELECT 'm4', NULL, family, NULL, avg(sales), count(*)::BIGINT FROM tr GROUP BY family
UNION ALL SELECT 'all', NULL, NULL, NULL, avg(sales), count(*)::BIGINT FROM tr HAVING count(*) > 0
"""

# Issues of each run's prediction table against the request ids.
SUBMISSION_ISSUES_SQL = """
WITH t AS (SELECT count(*) AS t_rows, count(DISTINCT id) AS t_ids FROM sales_requests),
r AS (
  SELECT s.run_id,
         count(*) AS n_rows,
         count(*) FILTER (WHERE s.sales IS NULL OR isnan(s.sales)) AS n_null,
         count(*) FILTER (WHERE isinf(s.sales)) AS n_inf,
         count(DISTINCT s.id) FILTER (WHERE s.id IN (SELECT id FROM sales_requests)) AS matched,
         count(DISTINCT s.id) FILTER (WHERE s.id NOT IN (SELECT id FROM sales_requests)) AS extra
  FROM submissions s GROUP BY s.run_id),
l AS (
  SELECT run_id, 'row_count' AS "check", n_rows - t_rows AS n FROM r, t
  UNION ALL SELECT run_id, 'missing_ids', t_ids - matched FROM r, t
  UNION ALL SELECT run_id, 'extra_ids', extra FROM r
  UNION ALL SELECT run_id, 'null_values', n_null FROM r
  UNION ALL SELECT run_id, 'infinite_values', n_inf FROM r)
SELECT run_id, "check", n::BIGINT AS n FROM l WHERE n <> 0
"""

# Clean sales: accepted rows normalised, latest delivery per (date, store, family).
CLEAN_SALES_SQL = f"""
WITH a AS (
  SELECT id, {parsed_date('date')} AS date, store_nbr,
         upper(regexp_replace(family, '^\\s+|\\s+$', '', 'g')) AS family, sales,
         coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(onpromotion, '^\\s+|\\s+$', '', 'g') AS DOUBLE)) AS BIGINT), 0)
           AS onpromotion,
         loaded_at
  FROM sales_history WHERE sales IS NOT NULL AND NOT isnan(sales))
SELECT id, date, store_nbr, family, sales, onpromotion, loaded_at FROM a WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date, store_nbr, family ORDER BY loaded_at DESC, id DESC) = 1
"""

# Mean historical sales for every request, 0 without any.
GLOBAL_MEAN_SQL = """
SELECT r.id, coalesce((SELECT avg(sales) FROM sales_history WHERE NOT isnan(sales)), 0.0) AS sales
FROM sales_requests r
"""

# Family codes in sorted name order, fitted on history; unseen or null -1.
FAMILY_LABEL_CODES_SQL = """
WITH v AS (SELECT family, row_number() OVER (ORDER BY family) - 1 AS code
           FROM (SELECT DISTINCT family FROM sales_history WHERE family IS NOT NULL))
SELECT r.id, coalesce(v.code, -1)::BIGINT AS family_encoded FROM sales_requests r LEFT JOIN v USING (family)
"""

# Family share of history rows; unseen or null 0.
FAMILY_FREQUENCY_SQL = """
WITH c AS (SELECT family, count(*) AS n FROM sales_history WHERE family IS NOT NULL GROUP BY family),
t AS (SELECT count(*) AS n FROM sales_history)
SELECT r.id, coalesce(c.n / t.n, 0.0) AS family_freq FROM sales_requests r LEFT JOIN c USING (family), t
"""

# Family mean sales; unseen families get the overall mean.
FAMILY_TARGET_SQL = """
WITH m AS (SELECT family, avg(sales) AS m FROM sales_history WHERE sales IS NOT NULL AND NOT isnan(sales)
           GROUP BY family),
g AS (SELECT avg(sales) AS m FROM sales_history WHERE sales IS NOT NULL AND NOT isnan(sales))
SELECT r.id, coalesce(m.m, g.m) AS family_target FROM sales_requests r LEFT JOIN m USING (family), g
"""

# Holiday flag per history row: a non-transferred event on the same date.
HOLIDAY_FLAG_SQL = f"""
WITH h AS (SELECT DISTINCT {parsed_date('date')} AS d FROM holiday_events WHERE NOT transferred),
f AS (SELECT id, {parsed_date('date')} AS d FROM sales_history)
SELECT f.id, f.d AS date, CASE WHEN h.d IS NULL THEN 0 ELSE 1 END AS is_holiday
FROM f LEFT JOIN h ON f.d = h.d
"""

# Calendar parts of every history row.
CALENDAR_FEATURES_SQL = f"""
WITH f AS (SELECT id, {parsed_date('date')} AS d FROM sales_history)
SELECT id, d AS date, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day, week(d)::INT AS week,
       (isodow(d) - 1)::INT AS day_of_week, CASE WHEN d IS NULL THEN NULL WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM f
"""

# Competition slug of each catalog URL (default host), or the bare trimmed value.
TASK_SLUGS_SQL = """
WITH t AS (SELECT task_id, regexp_replace(competition_url, '^\\s+|\\s+$', '', 'g') AS u FROM competitions)
SELECT task_id,
       CASE WHEN NOT starts_with(u, 'http') THEN u
            ELSE nullif(lower(regexp_extract(u, '(?i)contest-hub\\.example/(?:competitions|c)/([^/?]*)', 1)), '')
       END AS slug
FROM t
"""

# Sales one and seven rows earlier in each clean (store, family) series.
SALES_LAGS_SQL = f"""
WITH c AS ({CLEAN_SALES_SQL})
SELECT date, store_nbr, family,
       lag(sales, 1) OVER (PARTITION BY store_nbr, family ORDER BY date) AS sales_lag_1,
       lag(sales, 7) OVER (PARTITION BY store_nbr, family ORDER BY date) AS sales_lag_7
FROM c
"""

# Chronological 80/20 split that never cuts a date.
CHRONOLOGICAL_SPLIT_SQL = f"""
WITH f AS (SELECT id, {parsed_date('date')} AS d FROM sales_history),
c AS (SELECT d, count(*) AS n FROM f WHERE d IS NOT NULL GROUP BY d),
r AS (SELECT d, sum(n) OVER (ORDER BY d) AS cum FROM c),
k AS (SELECT min(d) AS cutoff FROM r WHERE cum >= ceil(0.8 * (SELECT sum(n) FROM c)))
SELECT f.id, f.d AS date,
       CASE WHEN f.d IS NULL THEN NULL WHEN f.d <= k.cutoff THEN 'train' ELSE 'validate' END AS split
FROM f, k
"""
