-- Current order lines and quantity per month, channel and hour of arrival.
WITH cur AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY line ORDER BY reg_dt DESC) AS rn FROM order_line
  ) WHERE rn = 1
),
h AS (
  SELECT substr(date, 1, 6) AS ym, channel,
    CASE WHEN regexp_full_match(time, '[0-9]{6}') OR regexp_full_match(time, '[0-9]{2}:[0-9]{2}')
         THEN CAST(substr(time, 1, 2) AS INTEGER) END AS hh, qty
  FROM cur
  WHERE regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
)
SELECT ym, channel, CASE WHEN hh BETWEEN 0 AND 23 THEN hh END AS hour_of_day,
  COUNT(*) AS line_count, CAST(COALESCE(SUM(qty), 0) AS DECIMAL(18,3)) AS qty
FROM h GROUP BY 1, 2, 3
