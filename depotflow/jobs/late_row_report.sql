-- How many days after the business date rows were loaded, per table and bucket.
WITH v AS (
  SELECT 'delivery_line' AS table_name, out_date AS k, reg_dt FROM delivery_line
  UNION ALL SELECT 'return_line', ret_date, reg_dt FROM return_line
  UNION ALL SELECT 'stock_move', move_date, reg_dt FROM stock_move
  UNION ALL SELECT 'order_line', date, reg_dt FROM order_line
),
d AS (
  SELECT table_name,
    CASE WHEN regexp_full_match(k, '[0-9]{8}') THEN CAST(try_strptime(k, '%Y%m%d') AS DATE) END AS biz,
    CAST(timezone('UTC', reg_dt) AS DATE) AS load_day
  FROM v
),
b AS (
  SELECT table_name, CASE WHEN biz IS NOT NULL THEN date_diff('day', biz, load_day) END AS lag,
    CASE WHEN biz IS NULL THEN 'invalid_date'
         WHEN date_diff('day', biz, load_day) < 0 THEN 'before'
         WHEN date_diff('day', biz, load_day) = 0 THEN 'same_day'
         WHEN date_diff('day', biz, load_day) <= 7 THEN '1-7'
         WHEN date_diff('day', biz, load_day) <= 31 THEN '8-31'
         ELSE '32+' END AS bucket
  FROM d
)
SELECT table_name, bucket, COUNT(*) AS rows, CAST(MAX(lag) AS INTEGER) AS max_lag_days
FROM b GROUP BY 1, 2
