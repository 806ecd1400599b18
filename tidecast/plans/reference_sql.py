"""Reference SQL of the exactly-defined jobs, in DuckDB's dialect.

Each constant states what one job returns, written independently of the
Spark plan, over the landed tables registered as views under their own
names (``option_sales``, ``option_catalog``, ``item_catalog``,
``calendar_events``, ``submission_template``).  The tests run both and
compare the rows.
"""

# The dense history y: every catalogue option on every day of the sales span.
HISTORY = """
WITH s AS (
  SELECT option_id, CAST(date AS DATE) AS date, sales_qty FROM option_sales
), span AS (
  SELECT min(date) AS F, max(date) AS L FROM s
), opts AS (
  SELECT DISTINCT option_id FROM option_catalog
), days AS (
  SELECT CAST(unnest(generate_series(CAST(F AS TIMESTAMP), CAST(L AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date FROM span
), daily AS (
  SELECT option_id, date, sum(coalesce(sales_qty, 0)) AS target FROM s GROUP BY option_id, date
), y AS (
  SELECT o.option_id, d.date, coalesce(daily.target, 0.0) AS target
  FROM opts o CROSS JOIN days d LEFT JOIN daily ON daily.option_id = o.option_id AND daily.date = d.date
)
"""

DAILY_TARGET = """
SELECT option_id, CAST(date AS DATE) AS date, sum(coalesce(sales_qty, 0)) AS target, count(*) AS n_lines
FROM option_sales GROUP BY 1, 2
"""

DENSIFY_DAILY = HISTORY + "SELECT option_id, date, target FROM y"

# Trailing statistics of every option at the last day L.
TRAILING = """
, st0 AS (
  SELECT y.option_id,
    count(*) AS n,
    avg(target) AS mean_all,
    avg(target) FILTER (WHERE date > L - 7) AS m7,
    avg(target) FILTER (WHERE date > L - 14) AS m14,
    avg(target) FILTER (WHERE date > L - 28) AS m28,
    avg(target) FILTER (WHERE date > L - 56) AS m56,
    avg(target) FILTER (WHERE date > L - 28 AND date <= L - 14) AS p14,
    avg(CASE WHEN target > 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE date > L - 56) AS nz
  FROM y, span GROUP BY y.option_id
), st1 AS (
  SELECT option_id, n, mean_all, m7 AS r7, m28 AS r28,
    CASE WHEN n >= 56 THEN m56 ELSE m28 END AS r56,
    CASE WHEN n >= 14 THEN m14 ELSE m7 END AS last14, p14, nz
  FROM st0
), st2 AS (
  SELECT *, CASE WHEN n >= 28 THEN p14 ELSE last14 END AS prev14 FROM st1
), trail AS (
  SELECT option_id, n, mean_all, r7, r28, r56,
    0.55 * r7 + 0.30 * r28 + 0.15 * r56 AS level,
    least(greatest((last14 + 1) / (prev14 + 1), 0.7), 1.35) AS trend, nz
  FROM st2
)
"""

TRAILING_LEVEL = HISTORY + TRAILING + "SELECT option_id, r7, r28, r56, level, trend, nz FROM trail"

PROFILE = """
, wk AS (
  SELECT option_id, isodow(date) - 1 AS dow, count(*) AS c,
    avg(target) FILTER (WHERE date > L - 56) AS m8
  FROM y, span GROUP BY 1, 2
), dows AS (SELECT CAST(unnest(range(7)) AS INTEGER) AS dow
), profile AS (
  SELECT t.option_id, d.dow,
    CASE WHEN coalesce(wk.c, 0) = 0 THEN greatest(t.level, 0)
         ELSE least(wk.c / 6.0, 1.0) * wk.m8 + (1 - least(wk.c / 6.0, 1.0)) * greatest(t.mean_all, t.level, 0)
    END AS profile
  FROM trail t CROSS JOIN dows d LEFT JOIN wk ON wk.option_id = t.option_id AND wk.dow = d.dow
)
"""

WEEKDAY_PROFILE = HISTORY + TRAILING + PROFILE + "SELECT option_id, CAST(dow AS INTEGER) AS dow, profile FROM profile"

BASELINE = """
, hz AS (SELECT CAST(unnest(range(1, 29)) AS INTEGER) AS h
), baseline AS (
  SELECT t.option_id, CAST(L + hz.h AS DATE) AS target_date, hz.h,
    greatest(
      t.level * least(greatest(p.profile / greatest(t.r28, 0.000001), 0.35), 2.8)
        * (1 + (t.trend - 1) * least(hz.h / 14.0, 1.0))
        * CASE WHEN t.nz < 0.25 THEN greatest(t.nz / 0.25, 0.4) ELSE 1.0 END,
      0) AS forecast
  FROM trail t CROSS JOIN hz CROSS JOIN span
  JOIN profile p ON p.option_id = t.option_id AND p.dow = isodow(L + hz.h) - 1
)
"""

BASELINE_FORECAST = HISTORY + TRAILING + PROFILE + BASELINE + "SELECT option_id, target_date, forecast FROM baseline"

# Recursive 7/14/28 lag mix, unrolled as four weekly steps: a step only
# reads observed days and the forecasts of earlier weeks.
MIX = """
, mean28 AS (
  SELECT option_id, avg(target) AS m FROM y, span WHERE date > L - 28 GROUP BY option_id
), mhz AS (SELECT CAST(unnest(range(1, 29)) AS INTEGER) AS h
), grid AS (
  SELECT o.option_id, mhz.h, CAST(L + mhz.h AS DATE) AS d FROM opts o CROSS JOIN mhz CROSS JOIN span
), w1 AS (
  SELECT g.option_id, g.d, g.h,
    CASE WHEN (CASE WHEN a.target IS NULL THEN 0 ELSE 0.5 END + CASE WHEN b.target IS NULL THEN 0 ELSE 0.3 END + CASE WHEN c.target IS NULL THEN 0 ELSE 0.2 END) > 0
      THEN greatest(0, (coalesce(0.5 * a.target, 0) + coalesce(0.3 * b.target, 0) + coalesce(0.2 * c.target, 0))
        / (CASE WHEN a.target IS NULL THEN 0 ELSE 0.5 END + CASE WHEN b.target IS NULL THEN 0 ELSE 0.3 END + CASE WHEN c.target IS NULL THEN 0 ELSE 0.2 END))
      ELSE m.m END AS f
  FROM grid g JOIN mean28 m ON m.option_id = g.option_id
  LEFT JOIN y a ON a.option_id = g.option_id AND a.date = g.d - 7
  LEFT JOIN y b ON b.option_id = g.option_id AND b.date = g.d - 14
  LEFT JOIN y c ON c.option_id = g.option_id AND c.date = g.d - 28
  WHERE g.h <= 7
), w2 AS (
  SELECT g.option_id, g.d, g.h,
    greatest(0, (0.5 * a.f + coalesce(0.3 * b.target, 0) + coalesce(0.2 * c.target, 0))
      / (0.5 + CASE WHEN b.target IS NULL THEN 0 ELSE 0.3 END + CASE WHEN c.target IS NULL THEN 0 ELSE 0.2 END)) AS f
  FROM grid g JOIN w1 a ON a.option_id = g.option_id AND a.d = g.d - 7
  LEFT JOIN y b ON b.option_id = g.option_id AND b.date = g.d - 14
  LEFT JOIN y c ON c.option_id = g.option_id AND c.date = g.d - 28
  WHERE g.h BETWEEN 8 AND 14
), w3 AS (
  SELECT g.option_id, g.d, g.h,
    greatest(0, (0.5 * a.f + 0.3 * b.f + coalesce(0.2 * c.target, 0))
      / (0.8 + CASE WHEN c.target IS NULL THEN 0 ELSE 0.2 END)) AS f
  FROM grid g JOIN w2 a ON a.option_id = g.option_id AND a.d = g.d - 7
  JOIN w1 b ON b.option_id = g.option_id AND b.d = g.d - 14
  LEFT JOIN y c ON c.option_id = g.option_id AND c.date = g.d - 28
  WHERE g.h BETWEEN 15 AND 21
), w4 AS (
  SELECT g.option_id, g.d, g.h,
    greatest(0, (0.5 * a.f + 0.3 * b.f + coalesce(0.2 * c.target, 0))
      / (0.8 + CASE WHEN c.target IS NULL THEN 0 ELSE 0.2 END)) AS f
  FROM grid g JOIN w3 a ON a.option_id = g.option_id AND a.d = g.d - 7
  JOIN w2 b ON b.option_id = g.option_id AND b.d = g.d - 14
  LEFT JOIN y c ON c.option_id = g.option_id AND c.date = g.d - 28
  WHERE g.h BETWEEN 22 AND 28
), mix AS (
  SELECT option_id, d AS target_date, h, f AS forecast FROM w1
  UNION ALL SELECT option_id, d, h, f FROM w2
  UNION ALL SELECT option_id, d, h, f FROM w3
  UNION ALL SELECT option_id, d, h, f FROM w4
)
"""

SEASONAL_MIX_FORECAST = HISTORY + MIX + "SELECT option_id, target_date, forecast FROM mix"

DAILY_FORECAST_TOTALS = HISTORY + MIX + "SELECT target_date, sum(forecast) AS total FROM mix GROUP BY 1"

HIERARCHY_MAPPING = """
WITH it AS (SELECT DISTINCT item_id, CAST(cate1_id AS VARCHAR) AS cate1_id, CAST(cate2_id AS VARCHAR) AS cate2_id FROM item_catalog)
SELECT o.option_id, o.item_id, it.cate1_id, it.cate2_id FROM option_catalog o LEFT JOIN it ON it.item_id = o.item_id
"""

CLEAN_EVENTS = """
SELECT DISTINCT CAST(date AS DATE) AS date, coalesce(name, 'none') AS event_name, coalesce(type, 'none') AS event_type
FROM calendar_events
"""

HOLIDAY_WINDOWS = """
WITH h AS (
  SELECT DISTINCT CASE WHEN coalesce(type, 'none') = '' THEN 'event' ELSE coalesce(type, 'none') END AS holiday,
    CAST(date AS DATE) AS event_date
  FROM calendar_events
), o AS (SELECT unnest(range(-3, 3)) AS day_offset)
SELECT holiday, event_date, CAST(day_offset AS INTEGER) AS day_offset, CAST(event_date + CAST(day_offset AS INTEGER) AS DATE) AS ds
FROM h CROSS JOIN o
"""

DEFAULT_DIMENSIONS = """
SELECT DISTINCT option_id, option_id AS item_id, 0.0 AS label_price, 'unknown' AS cate1_id, 'unknown' AS cate2_id
FROM option_sales
"""

CALENDAR_FEATURES = HISTORY + """
SELECT date, CAST(isodow(date) - 1 AS INTEGER) AS dow, CAST(dayofmonth(date) AS INTEGER) AS dom,
  CAST(month(date) AS INTEGER) AS month_num, CAST(weekofyear(date) AS INTEGER) AS weekofyear,
  CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend, CAST(date - F AS INTEGER) AS trend_idx
FROM days, span
"""

DAILY_ATTRIBUTES = """
WITH s AS (
  SELECT *, CAST(date AS DATE) AS day FROM option_sales
), g AS (
  SELECT option_id, day,
    arg_max(player_group_id, (date, ingested_at, record_id, player_group_id)) FILTER (WHERE player_group_id IS NOT NULL) AS pg
  FROM s GROUP BY 1, 2
)
SELECT s.option_id, s.day AS date, sum(coalesce(sales_qty, 0)) AS target,
  sum(coalesce(sales_amount, 0)) AS sales_amount, sum(coalesce(label_amount, 0)) AS label_amount,
  max(CASE WHEN is_online_begin THEN 1 ELSE 0 END) AS is_online_begin,
  max(CASE WHEN is_online_end THEN 1 ELSE 0 END) AS is_online_end,
  any_value(g.pg) AS player_group_id
FROM s JOIN g ON g.option_id = s.option_id AND g.day = s.day
GROUP BY 1, 2
"""

AS_OF_CUTOFF = HISTORY + "SELECT option_id, date, target FROM y, span WHERE date <= L - 28"

HORIZON_ACTUALS = HISTORY + """
SELECT option_id, date AS target_date, target AS actual FROM y, span WHERE date > L - 28 AND date <= L
"""

MAPPING = """
, it AS (SELECT DISTINCT item_id, CAST(cate1_id AS VARCHAR) AS cate1_id, CAST(cate2_id AS VARCHAR) AS cate2_id FROM item_catalog
), mp AS (
  SELECT o.option_id, o.item_id, it.cate1_id, it.cate2_id FROM option_catalog o LEFT JOIN it ON it.item_id = o.item_id
)
"""

HIERARCHY_ROLLUP = HISTORY + MAPPING + """
SELECT 'item' AS level, mp.item_id AS key, date, sum(target) AS total FROM y JOIN mp USING (option_id)
WHERE mp.item_id IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT 'cate2', mp.cate2_id, date, sum(target) FROM y JOIN mp USING (option_id) WHERE mp.cate2_id IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT 'total', 'total', date, sum(target) FROM y GROUP BY 1, 2, 3
"""

RECENT_SHARES = HISTORY + MAPPING + """
, rs AS (SELECT option_id, sum(target) AS s FROM y, span WHERE date > L - 28 GROUP BY 1
), pairs AS (
  SELECT 'item' AS parent_level, mp.item_id AS parent, mp.option_id AS child, coalesce(rs.s, 0) AS cs
  FROM mp LEFT JOIN rs USING (option_id) WHERE mp.item_id IS NOT NULL
  UNION ALL
  SELECT 'cate2', mp.cate2_id, mp.item_id, sum(coalesce(rs.s, 0))
  FROM mp LEFT JOIN rs USING (option_id) WHERE mp.item_id IS NOT NULL AND mp.cate2_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT parent_level, parent, child,
  CASE WHEN sum(cs) OVER (PARTITION BY parent_level, parent) > 0 THEN cs / sum(cs) OVER (PARTITION BY parent_level, parent) ELSE 0 END AS share
FROM pairs
"""

BLENDED_SHARES = HISTORY + """
, b AS (
  SELECT o.option_id, o.item_id,
    0.7 * coalesce((SELECT sum(target) FROM y, span WHERE y.option_id = o.option_id AND date > L - 28), 0)
    + 0.3 * coalesce((SELECT sum(target) FROM y, span WHERE y.option_id = o.option_id AND date > L - 84), 0) + 0.000001 AS b
  FROM option_catalog o WHERE o.item_id IS NOT NULL
)
SELECT option_id, item_id, b / sum(b) OVER (PARTITION BY item_id) AS share FROM b
"""

# Seasonal mix of a parent series P(parent, date) at L, as four weekly steps.
PARENT_MIX = """
, pm28 AS (SELECT parent, avg(target) AS m FROM P, span WHERE date > L - 28 GROUP BY parent
), phz AS (SELECT CAST(unnest(range(1, 29)) AS INTEGER) AS h
), pgrid AS (SELECT DISTINCT P.parent, phz.h, CAST(L + phz.h AS DATE) AS d FROM P CROSS JOIN phz CROSS JOIN span
), p1 AS (
  SELECT g.parent, g.d, g.h, greatest(0, 0.5 * a.target + 0.3 * b.target + 0.2 * c.target) AS f
  FROM pgrid g JOIN P a ON a.parent = g.parent AND a.date = g.d - 7
  JOIN P b ON b.parent = g.parent AND b.date = g.d - 14 JOIN P c ON c.parent = g.parent AND c.date = g.d - 28
  WHERE g.h <= 7
), p2 AS (
  SELECT g.parent, g.d, g.h, greatest(0, 0.5 * a.f + 0.3 * b.target + 0.2 * c.target) AS f
  FROM pgrid g JOIN p1 a ON a.parent = g.parent AND a.d = g.d - 7
  JOIN P b ON b.parent = g.parent AND b.date = g.d - 14 JOIN P c ON c.parent = g.parent AND c.date = g.d - 28
  WHERE g.h BETWEEN 8 AND 14
), p3 AS (
  SELECT g.parent, g.d, g.h, greatest(0, 0.5 * a.f + 0.3 * b.f + 0.2 * c.target) AS f
  FROM pgrid g JOIN p2 a ON a.parent = g.parent AND a.d = g.d - 7
  JOIN p1 b ON b.parent = g.parent AND b.d = g.d - 14 JOIN P c ON c.parent = g.parent AND c.date = g.d - 28
  WHERE g.h BETWEEN 15 AND 21
), p4 AS (
  SELECT g.parent, g.d, g.h, greatest(0, 0.5 * a.f + 0.3 * b.f + 0.2 * c.target) AS f
  FROM pgrid g JOIN p3 a ON a.parent = g.parent AND a.d = g.d - 7
  JOIN p2 b ON b.parent = g.parent AND b.d = g.d - 14 JOIN P c ON c.parent = g.parent AND c.date = g.d - 28
  WHERE g.h BETWEEN 22 AND 28
), pmix AS (
  SELECT parent, d AS target_date, h, f AS forecast FROM p1 UNION ALL SELECT parent, d, h, f FROM p2
  UNION ALL SELECT parent, d, h, f FROM p3 UNION ALL SELECT parent, d, h, f FROM p4
)
"""

TOPDOWN = """
, links AS (
  SELECT 'item' AS lvl, option_id, item_id AS parent FROM mp WHERE item_id IS NOT NULL
  UNION ALL SELECT 'cate2', option_id, cate2_id FROM mp WHERE cate2_id IS NOT NULL
), P0 AS (SELECT lvl, parent, date, sum(target) AS target FROM y JOIN links USING (option_id) GROUP BY 1, 2, 3
), P AS (SELECT lvl || '|' || parent AS parent, date, target FROM P0
)
""" + PARENT_MIX + """
, csum AS (
  SELECT links.lvl, links.option_id, links.lvl || '|' || links.parent AS parent, sum(y.target) AS cs
  FROM links JOIN y USING (option_id), span WHERE y.date > L - 28 GROUP BY 1, 2, 3
), sh AS (
  SELECT lvl, option_id, parent,
    CASE WHEN sum(cs) OVER (PARTITION BY parent) > 0 THEN cs / sum(cs) OVER (PARTITION BY parent) ELSE 0 END AS share
  FROM csum
), topdown AS (
  SELECT sh.lvl AS parent_level, sh.option_id, pmix.target_date, pmix.h, pmix.forecast * sh.share AS forecast
  FROM sh JOIN pmix USING (parent)
)
"""

TOPDOWN_MIX_FORECAST = HISTORY + MAPPING + TOPDOWN + "SELECT parent_level, option_id, target_date, forecast FROM topdown"

TOTALS = """
, T AS (SELECT date, sum(target) AS total FROM y GROUP BY date
), qb AS (
  SELECT quantile_cont(total, 0.05) AS q05, quantile_cont(total, 0.10) AS q10, quantile_cont(total, 0.95) AS q95,
    quantile_cont(total, 0.97) AS q97, quantile_cont(total, 0.98) AS q98, avg(total) AS mean56
  FROM T, span WHERE date > L - 56
)
"""

QUANTILE_BOUNDS = HISTORY + TOTALS + "SELECT * FROM qb"

RESID = """
, R AS (
  SELECT date, total,
    avg(total) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7,
    avg(total) OVER (ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS ma14
  FROM T
), RS AS (SELECT date, total, ma7, ma14, total - (0.6 * ma7 + 0.4 * ma14) AS resid FROM R
)
"""

SMOOTHED_RESIDUALS = HISTORY + TOTALS + RESID + "SELECT date, total, ma7, ma14, resid FROM RS"

RATIOS = """
, OR0 AS (
  SELECT option_id, date, target,
    0.45 * avg(target) OVER (PARTITION BY option_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
    + 0.55 * avg(target) OVER (PARTITION BY option_id ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS den
  FROM y
), ORAT AS (
  SELECT option_id, date, least(greatest(CASE WHEN den <> 0 THEN target / den ELSE 1.0 END, 0.35), 2.25) AS ratio FROM OR0
), TR0 AS (
  SELECT date, total,
    0.45 * avg(total) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
    + 0.55 * avg(total) OVER (ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS den
  FROM T
), TRAT AS (
  SELECT date, least(greatest(CASE WHEN den <> 0 THEN total / den ELSE 1.0 END, 0.55), 1.75) AS ratio FROM TR0
)
"""

SHAPE_RATIOS = HISTORY + TOTALS + RATIOS + """
SELECT 'option' AS level, option_id AS key, date, ratio FROM ORAT
UNION ALL SELECT 'total', 'total', date, ratio FROM TRAT
"""

# Lag weights 7: .45, 14: .30, 21: .15, 28: .10 as a table.
L4 = """
, l4 AS (SELECT * FROM (VALUES (7, 0.45), (14, 0.30), (21, 0.15), (28, 0.10)) AS t(lag, w)
)
"""

WEIGHTED_LAG_LOOKUP = HISTORY + L4 + """
, hz AS (SELECT CAST(unnest(range(1, 29)) AS INTEGER) AS h
), g AS (SELECT o.option_id, hz.h, CAST(L - 28 + hz.h AS DATE) AS d FROM opts o CROSS JOIN hz CROSS JOIN span
), j AS (
  SELECT g.option_id, g.d, l4.w, y.target
  FROM g CROSS JOIN l4 CROSS JOIN span
  LEFT JOIN y ON y.option_id = g.option_id AND y.date = g.d - l4.lag AND y.date <= L - 28
)
SELECT option_id, d AS target_date,
  sum(w * target) FILTER (WHERE target IS NOT NULL) / sum(w) FILTER (WHERE target IS NOT NULL) AS value,
  CAST(count(target) AS INTEGER) AS n_lags
FROM j GROUP BY 1, 2
"""

RESCALE_TO_TOTAL = HISTORY + TRAILING + PROFILE + BASELINE + MIX + """
, tgt AS (SELECT target_date, sum(forecast) AS t FROM baseline GROUP BY 1
), base AS (SELECT target_date, sum(forecast) AS b FROM mix GROUP BY 1
)
SELECT m.option_id, m.target_date, CASE WHEN base.b <> 0 THEN m.forecast * tgt.t / base.b ELSE m.forecast END AS forecast
FROM mix m JOIN base USING (target_date) JOIN tgt USING (target_date)
"""

RESIDUAL = """
, FS AS (SELECT target_date, h, sum(forecast) AS s FROM mix GROUP BY 1, 2
), rl AS (
  SELECT FS.target_date, FS.h, FS.s,
    coalesce(sum(l4.w * RS.resid) / sum(l4.w) FILTER (WHERE RS.resid IS NOT NULL), 0) AS lw
  FROM FS CROSS JOIN l4 CROSS JOIN span
  LEFT JOIN RS ON RS.date = FS.target_date - l4.lag AND RS.date <= L
  GROUP BY 1, 2, 3
), rt AS (
  SELECT target_date, s,
    least(greatest(s + 0.5 * (1 - 0.25 * (h - 1) / 27.0) * lw, greatest(0, q10)), q95 + 15) AS total
  FROM rl, qb
), resid_fc AS (
  SELECT m.option_id, m.target_date, m.h, CASE WHEN rt.s <> 0 THEN m.forecast * rt.total / rt.s ELSE m.forecast END AS forecast
  FROM mix m JOIN rt USING (target_date)
)
"""

RESIDUAL_CORRECTION = HISTORY + TOTALS + RESID + L4 + MIX + RESIDUAL + "SELECT option_id, target_date, forecast FROM resid_fc"

# Anchor lags 7: .42, 14: .25, 21: .16, 28: .10, 35: .05, 42: .02 and the
# medium lift profile (0.32 for days 15-21, 0.55 for days 22-28).
LIFT = """
, la AS (SELECT * FROM (VALUES (7, 0.42), (14, 0.25), (21, 0.16), (28, 0.10), (35, 0.05), (42, 0.02)) AS t(lag, w)
), V AS (SELECT target_date, h, sum(forecast) AS v FROM mix GROUP BY 1, 2
), rec AS (
  SELECT 0.65 * avg(total) FILTER (WHERE date > L - 14) + 0.35 * avg(total) FILTER (WHERE date > L - 28) AS recent
  FROM T, span WHERE date <= L
), an AS (
  SELECT V.target_date, V.h, V.v, rec.recent,
    sum(la.w * T.total) / sum(la.w) FILTER (WHERE T.total IS NOT NULL) AS lw
  FROM V CROSS JOIN la CROSS JOIN span CROSS JOIN rec
  LEFT JOIN T ON T.date = V.target_date - la.lag AND T.date <= L
  GROUP BY 1, 2, 3, 4
), lifted AS (
  SELECT target_date, h, v,
    0.75 * coalesce(lw, recent) + 0.25 * recent AS anchor
  FROM an
)
"""

FAR_HORIZON_LIFT = HISTORY + TOTALS + MIX + LIFT + """
SELECT target_date,
  CASE WHEN h >= 15 AND v < anchor
    THEN v + (CASE WHEN h <= 21 THEN 0.32 ELSE 0.55 END) * least(greatest((h - 14) / 14.0, 0), 1) * (anchor - v)
    ELSE v END AS total
FROM lifted
"""

GROUP_RECONCILIATION = HISTORY + MAPPING + MIX + """
, G AS (SELECT mp.cate2_id AS g, date, sum(target) AS total FROM y JOIN mp USING (option_id) WHERE mp.cate2_id IS NOT NULL GROUP BY 1, 2
), ok AS (SELECT g FROM G, span WHERE date > L - 28 GROUP BY g HAVING sum(total) > 0 AND count(*) >= 28
), gq AS (
  SELECT g, quantile_cont(total, 0.98) AS q98, avg(total) AS mean56 FROM G, span WHERE date > L - 56 GROUP BY g
), la AS (SELECT * FROM (VALUES (7, 0.42), (14, 0.25), (21, 0.16), (28, 0.10), (35, 0.05), (42, 0.02)) AS t(lag, w)
), V AS (
  SELECT mp.cate2_id AS g, mix.target_date, mix.h, sum(mix.forecast) AS v
  FROM mix JOIN mp USING (option_id) WHERE mp.cate2_id IN (SELECT g FROM ok) GROUP BY 1, 2, 3
), rec AS (
  SELECT g, 0.65 * avg(total) FILTER (WHERE date > L - 14) + 0.35 * avg(total) FILTER (WHERE date > L - 28) AS recent
  FROM G, span GROUP BY g
), an AS (
  SELECT V.g, V.target_date, V.h, V.v, rec.recent, sum(la.w * G.total) / sum(la.w) FILTER (WHERE G.total IS NOT NULL) AS lw
  FROM V JOIN rec USING (g) CROSS JOIN la CROSS JOIN span
  LEFT JOIN G ON G.g = V.g AND G.date = V.target_date - la.lag AND G.date <= L
  GROUP BY 1, 2, 3, 4, 5
), gl AS (
  SELECT an.g, target_date, v,
    least(greatest(
      CASE WHEN h >= 15 AND v < 0.75 * coalesce(lw, recent) + 0.25 * recent
        THEN v + (CASE WHEN h <= 21 THEN 0.32 ELSE 0.55 END) * least(greatest((h - 14) / 14.0, 0), 1)
          * (0.75 * coalesce(lw, recent) + 0.25 * recent - v)
        ELSE v END, 0), gq.q98 + greatest(2, 0.10 * gq.mean56)) AS total
  FROM an JOIN gq USING (g)
)
SELECT mix.option_id, mix.target_date,
  CASE WHEN gl.v IS NOT NULL AND gl.v <> 0 THEN mix.forecast * gl.total / gl.v ELSE mix.forecast END AS forecast
FROM mix JOIN mp USING (option_id) LEFT JOIN gl ON gl.g = mp.cate2_id AND gl.target_date = mix.target_date
"""

OPTION_SHAPE_CTE = """
, osr AS (
  SELECT m.option_id, m.target_date, m.h, m.forecast,
    coalesce(sum(l4.w * o.ratio) / sum(l4.w) FILTER (WHERE o.ratio IS NOT NULL), 1.0) AS r
  FROM mix m CROSS JOIN l4 CROSS JOIN span
  LEFT JOIN ORAT o ON o.option_id = m.option_id AND o.date = m.target_date - l4.lag AND o.date <= L
  GROUP BY 1, 2, 3, 4
), shaped AS (
  SELECT option_id, target_date, h,
    forecast * least(greatest(1 + 0.45 * (1 - 0.30 * (h - 1) / 27.0) * (r - 1), 0.65), 1.45) AS forecast
  FROM osr
)
"""

OPTION_SHAPE = HISTORY + TOTALS + RATIOS + L4 + MIX + OPTION_SHAPE_CTE + "SELECT option_id, target_date, forecast FROM shaped"

HORIZON_HYBRID = HISTORY + MAPPING + TOTALS + RESID + RATIOS + L4 + MIX + RESIDUAL + OPTION_SHAPE_CTE + TOPDOWN + """
SELECT r.option_id, r.target_date,
  CASE WHEN r.h <= 7 THEN r.forecast WHEN r.h <= 14 THEN 0.65 * r.forecast + 0.35 * t.forecast ELSE s.forecast END AS forecast
FROM resid_fc r
JOIN topdown t ON t.parent_level = 'item' AND t.option_id = r.option_id AND t.target_date = r.target_date
JOIN shaped s ON s.option_id = r.option_id AND s.target_date = r.target_date
"""

ENRICH = """
, attrs AS (
  SELECT option_id, CAST(date AS DATE) AS date, sum(coalesce(sales_amount, 0)) AS sales_amount,
    sum(coalesce(label_amount, 0)) AS label_amount,
    max(CASE WHEN is_online_begin THEN 1 ELSE 0 END) AS is_online_begin,
    max(CASE WHEN is_online_end THEN 1 ELSE 0 END) AS is_online_end,
    arg_max(player_group_id, (date, ingested_at, record_id, player_group_id)) FILTER (WHERE player_group_id IS NOT NULL) AS player_group_id
  FROM option_sales GROUP BY 1, 2
), cev AS (
  SELECT DISTINCT CAST(date AS DATE) AS date, coalesce(name, 'none') AS event_name, coalesce(type, 'none') AS event_type FROM calendar_events
), ev AS (
  SELECT date, event_name, event_type FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY event_name, event_type) AS r FROM cev) WHERE r = 1
), ep AS (
  SELECT y.option_id, y.date, y.target, mp.item_id, oc.label_price, mp.cate1_id, mp.cate2_id,
    coalesce(a.sales_amount, 0.0) AS sales_amount, coalesce(a.label_amount, 0.0) AS label_amount,
    coalesce(a.is_online_begin, 0) AS is_online_begin, coalesce(a.is_online_end, 0) AS is_online_end,
    coalesce(a.player_group_id, 'unknown') AS player_group_id,
    coalesce(ev.event_name, 'none') AS event_name, coalesce(ev.event_type, 'none') AS event_type
  FROM y JOIN mp USING (option_id) JOIN option_catalog oc USING (option_id)
  LEFT JOIN attrs a ON a.option_id = y.option_id AND a.date = y.date
  LEFT JOIN ev ON ev.date = y.date
)
"""

ENRICH_PANEL = HISTORY + MAPPING + ENRICH + "SELECT * FROM ep"

PRICES = """
, pf0 AS (
  SELECT ep.*, CASE WHEN target > 0 THEN sales_amount / target ELSE 0.0 END AS unit_sales_price,
    CASE WHEN target > 0 THEN label_amount / target ELSE coalesce(label_price, 0.0) END AS unit_label_price,
    CASE WHEN label_amount > 0 THEN sales_amount / greatest(label_amount, 0.000001) ELSE 1.0 END AS discount_ratio
  FROM ep
), pf AS (
  SELECT *, greatest(0.0, 1 - discount_ratio) AS discount_depth, coalesce(label_price, 0.0) - unit_sales_price AS price_gap_to_label
  FROM pf0
)
"""

PRICE_FEATURES = HISTORY + MAPPING + ENRICH + PRICES + """
SELECT option_id, date, unit_sales_price, unit_label_price, discount_ratio, discount_depth, price_gap_to_label FROM pf
"""

RELATIVE_PRICE = """
WITH m AS (SELECT item_id, median(label_price) AS m FROM option_catalog WHERE item_id IS NOT NULL GROUP BY 1)
SELECT o.option_id, CASE WHEN m.m > 0 THEN coalesce(o.label_price, 0) / greatest(m.m, 0.000001) ELSE 1.0 END AS relative_price_in_item
FROM option_catalog o LEFT JOIN m USING (item_id)
"""

PRICE_RANK = """
WITH p AS (
  SELECT option_id, rank() OVER (PARTITION BY item_id ORDER BY label_price) AS r,
    count(*) OVER (PARTITION BY item_id, label_price) AS t, count(*) OVER (PARTITION BY item_id) AS n
  FROM option_catalog WHERE item_id IS NOT NULL AND label_price IS NOT NULL
)
SELECT o.option_id, coalesce((p.r + (p.t - 1) / 2.0) / p.n, 0.5) AS price_rank_in_item
FROM option_catalog o LEFT JOIN p USING (option_id)
"""

ONLINE = """
, on0 AS (
  SELECT ep.*, least(greatest(
      sum(is_online_begin) OVER (PARTITION BY option_id ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      - sum(is_online_end) OVER (PARTITION BY option_id ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0), 1) AS online_state,
    max(CASE WHEN is_online_begin = 1 THEN date END) OVER (PARTITION BY option_id ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lb
  FROM ep
), onl AS (
  SELECT on0.*, CAST(CASE WHEN lag(online_state) OVER (PARTITION BY option_id ORDER BY date) IS NULL
      OR lag(online_state) OVER (PARTITION BY option_id ORDER BY date) <> online_state THEN 1 ELSE 0 END AS INTEGER) AS online_state_change,
    CAST(coalesce(least(date - lb, 999), 999) AS INTEGER) AS days_since_online_begin
  FROM on0
)
"""

ONLINE_STATE = HISTORY + MAPPING + ENRICH + ONLINE + "SELECT option_id, date, CAST(online_state AS INTEGER) AS online_state, online_state_change FROM onl"

DAYS_SINCE_ONLINE = HISTORY + MAPPING + ENRICH + ONLINE + "SELECT option_id, date, days_since_online_begin FROM onl"

ONLINE_CHANGE_COUNTS = HISTORY + MAPPING + ENRICH + ONLINE + """
SELECT option_id, onl.date,
""" + ",\n".join(
    f"  CAST(CASE WHEN onl.date - F >= {k} THEN sum(online_state_change) OVER (PARTITION BY option_id ORDER BY onl.date "
    f"RANGE BETWEEN INTERVAL {k} DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) END AS INTEGER) AS online_change_count_{k}"
    for k in (7, 14, 28, 56)
) + "\nFROM onl, span"

ITEM_SHARE = HISTORY + """
, it AS (SELECT y.option_id, y.date, y.target, o.item_id FROM y JOIN option_catalog o USING (option_id)
), tot AS (SELECT item_id, date, sum(target) AS item_target FROM it WHERE item_id IS NOT NULL GROUP BY 1, 2)
SELECT it.option_id, it.date, tot.item_target,
  CASE WHEN tot.item_target > 0 THEN it.target / tot.item_target ELSE 0.0 END AS share
FROM it LEFT JOIN tot ON tot.item_id = it.item_id AND tot.date = it.date
"""

ITEM_PROMO_INTENSITY = HISTORY + MAPPING + ENRICH + PRICES + """
, ip AS (SELECT item_id, date, avg(discount_depth) AS v FROM pf WHERE item_id IS NOT NULL GROUP BY 1, 2)
SELECT pf.option_id, pf.date, ip.v AS item_promo_intensity FROM pf LEFT JOIN ip ON ip.item_id = pf.item_id AND ip.date = pf.date
"""


def _lag_sql(col: str, k: int, alias: str, part: str = "option_id") -> str:
    return (
        f"  max({col}) OVER (PARTITION BY {part} ORDER BY date RANGE BETWEEN INTERVAL {k} DAY PRECEDING "
        f"AND INTERVAL {k} DAY PRECEDING) AS {alias}"
    )


def _roll_sql(expr: str, k: int, alias: str, fn: str = "avg", part: str = "option_id") -> str:
    return (
        f"  CASE WHEN date - F >= {k} THEN {fn}({expr}) OVER (PARTITION BY {part} ORDER BY date "
        f"RANGE BETWEEN INTERVAL {k} DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) END AS {alias}"
    )


TARGET_LAGS = HISTORY + "SELECT option_id, date,\n" + ",\n".join(
    _lag_sql("target", k, f"lag_{k}") for k in (1, 7, 14, 21, 28, 35, 42, 56)
) + "\nFROM y"

TARGET_ROLLING = HISTORY + "SELECT option_id, date,\n" + ",\n".join(
    _roll_sql("target", k, f"roll_mean_{k}") + ",\n" + _roll_sql("CASE WHEN target = 0 THEN 1.0 ELSE 0.0 END", k, f"roll_zero_{k}")
    for k in (7, 14, 28, 56)
) + "\nFROM y, span"

PRICE_ROLLING = HISTORY + MAPPING + ENRICH + PRICES + "SELECT option_id, date,\n" + ",\n".join(
    _roll_sql("discount_depth", k, f"discount_depth_mean_{k}") + ",\n" + _roll_sql("unit_sales_price", k, f"unit_sales_price_mean_{k}")
    for k in (7, 14, 28, 56)
) + "\nFROM pf, span"

PRICE_LAGS = HISTORY + MAPPING + ENRICH + PRICES + "SELECT option_id, date,\n" + ",\n".join(
    _lag_sql("discount_depth", k, f"discount_depth_lag_{k}") + ",\n" + _lag_sql("unit_sales_price", k, f"unit_sales_price_lag_{k}")
    for k in (1, 7, 14, 28)
) + "\nFROM pf"

ITEM_LAGS = HISTORY + """
, itd AS (SELECT o.item_id, y.date, sum(y.target) AS item_target FROM y JOIN option_catalog o USING (option_id)
  WHERE o.item_id IS NOT NULL GROUP BY 1, 2)
SELECT item_id, date, item_target,
""" + ",\n".join(_lag_sql("item_target", k, f"item_lag_{k}", "item_id") for k in (1, 7, 14, 28)) + "\nFROM itd"

ITEM_ROLLING = HISTORY + MAPPING + ENRICH + PRICES + """
, itd AS (SELECT item_id, date, sum(target) AS item_target, avg(discount_depth) AS ipi FROM pf WHERE item_id IS NOT NULL GROUP BY 1, 2
), itr AS (
  SELECT item_id, date,
""" + ",\n".join(
    _roll_sql("item_target", k, f"irm{k}", part="item_id") + ",\n" + _roll_sql("ipi", k, f"ipm{k}", part="item_id") for k in (7, 28)
) + """
  FROM itd, span
), sh AS (
  SELECT pf.option_id, pf.date, pf.item_id,
    CASE WHEN itd.item_target > 0 THEN pf.target / itd.item_target ELSE 0.0 END AS share
  FROM pf LEFT JOIN itd ON itd.item_id = pf.item_id AND itd.date = pf.date
), shr AS (
  SELECT option_id, date, item_id,
""" + ",\n".join(_roll_sql("share", k, f"srm{k}") for k in (7, 28)) + """
  FROM sh, span
)
SELECT shr.option_id, shr.date, itr.irm7 AS item_roll_mean_7, shr.srm7 AS share_roll_mean_7, itr.ipm7 AS item_promo_intensity_mean_7,
  itr.irm28 AS item_roll_mean_28, shr.srm28 AS share_roll_mean_28, itr.ipm28 AS item_promo_intensity_mean_28
FROM shr LEFT JOIN itr ON itr.item_id = shr.item_id AND itr.date = shr.date
"""

VOLUME = """
, vol AS (
  SELECT option_id, date, target,
""" + _roll_sql("target", 56, "vol56", "sum") + ",\n" + _roll_sql("CASE WHEN target > 0 THEN 1.0 ELSE 0.0 END", 56, "nz56") + """
  FROM y, span
), segb AS (
  SELECT date, quantile_cont(vol56, 0.5) AS med, quantile_cont(vol56, 0.25) AS q25 FROM vol WHERE vol56 IS NOT NULL GROUP BY 1
), seg AS (
  SELECT vol.option_id, vol.date, CASE WHEN vol56 IS NULL THEN 'mid'
      WHEN vol56 <= q25 OR nz56 <= 0.20 THEN 'sparse'
      WHEN vol56 >= med AND nz56 >= 0.45 THEN 'high_volume' ELSE 'mid' END AS segment
  FROM vol LEFT JOIN segb USING (date)
)
"""

VOLUME_STATS = HISTORY + VOLUME + "SELECT option_id, date, vol56, nz56 FROM vol"

DEMAND_SEGMENTS = HISTORY + VOLUME + "SELECT option_id, date, segment FROM seg"

LABELS = """
, hz AS (SELECT CAST(unnest(range(1, 29)) AS INTEGER) AS h
), lab AS (
  SELECT f.option_id, f.date, hz.h, t.target AS label
  FROM y f CROSS JOIN hz CROSS JOIN span
  JOIN y t ON t.option_id = f.option_id AND t.date = f.date + hz.h
  WHERE f.date >= F + 56 AND f.date + hz.h <= L - 28 - 1
)
"""

DIRECT_LABELS = HISTORY + LABELS + "SELECT * FROM lab"

SEGMENT_TRAINING_SETS = HISTORY + VOLUME + LABELS + """
, tr AS (SELECT lab.h, seg.segment FROM lab JOIN seg ON seg.option_id = lab.option_id AND seg.date = lab.date
), sc AS (SELECT segment, count(*) AS n_score FROM seg, span WHERE seg.date = L - 28 GROUP BY 1
), ns AS (SELECT h, segment, count(*) AS n FROM tr GROUP BY 1, 2
), nh AS (SELECT h, count(*) AS n FROM tr GROUP BY 1)
SELECT hz.h, sc.segment, sc.n_score, coalesce(ns.n, 0) AS n_segment, coalesce(ns.n, 0) < 100 AS uses_all,
  CASE WHEN coalesce(ns.n, 0) < 100 THEN coalesce(nh.n, 0) ELSE ns.n END AS n_train
FROM sc CROSS JOIN hz LEFT JOIN ns ON ns.h = hz.h AND ns.segment = sc.segment LEFT JOIN nh ON nh.h = hz.h
"""

ORIGINS = """
WITH span AS (SELECT min(CAST(date AS DATE)) AS F, max(CAST(date AS DATE)) AS L FROM option_sales
), ks AS (SELECT CAST(unnest(range(10)) AS INTEGER) AS k
), cand AS (SELECT k, CAST(L - 28 - 7 * k AS DATE) AS origin, F FROM ks, span
), org AS (
  SELECT 'capped' AS style, k, origin FROM cand WHERE origin >= F + 56
  UNION ALL SELECT 'fixed', k, origin FROM cand WHERE k < 6
)
"""

BACKTEST_ORIGINS = ORIGINS + "SELECT style, k, origin FROM org"

SPLIT_ORIGINS = ORIGINS + """
, n AS (SELECT style, count(*) AS n FROM org GROUP BY 1)
SELECT style, origin, CASE WHEN k < (CASE WHEN style = 'capped' AND n <= 2 THEN n - 1 ELSE 2 END) THEN 'holdout' ELSE 'selection' END AS split
FROM org JOIN n USING (style)
"""

HORIZON_BUCKETS = HISTORY + """
SELECT option_id, date AS target_date, CAST(date - (L - 28) AS INTEGER) AS horizon,
  CASE WHEN date - (L - 28) <= 7 THEN '1-7' WHEN date - (L - 28) <= 14 THEN '8-14' WHEN date - (L - 28) <= 21 THEN '15-21' ELSE '22-28' END AS bucket
FROM y, span WHERE date > L - 28
"""

SUBMISSION_PAYLOAD = HISTORY + TRAILING + PROFILE + BASELINE + """
, arr AS (SELECT option_id, list(round_even(forecast, 6) ORDER BY target_date) AS fc FROM baseline GROUP BY 1)
SELECT t.position, t.option_id, coalesce(arr.fc, [0.0 for x in range(28)]) AS forecast
FROM submission_template t LEFT JOIN arr USING (option_id)
"""

TOP_OPTIONS = HISTORY + TRAILING + PROFILE + BASELINE + """
, tot AS (SELECT option_id, sum(forecast) AS total FROM baseline GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY round(total, 10) DESC, option_id) AS INTEGER) AS rank, option_id, total
FROM tot ORDER BY rank LIMIT 10
"""
