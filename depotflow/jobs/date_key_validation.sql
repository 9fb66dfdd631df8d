-- Valid, day-zero, malformed, blank and missing date keys per date column.
WITH v AS (
  SELECT 'opening_stock' AS table_name, 'condate' AS column_name, condate AS k FROM opening_stock
  UNION ALL SELECT 'delivery_line', 'out_date', out_date FROM delivery_line
  UNION ALL SELECT 'return_line', 'ret_date', ret_date FROM return_line
  UNION ALL SELECT 'stock_move', 'move_date', move_date FROM stock_move
  UNION ALL SELECT 'ar_ledger', 'condate', condate FROM ar_ledger
  UNION ALL SELECT 'order_line', 'date', date FROM order_line
  UNION ALL SELECT 'order_line', 'out_date', out_date FROM order_line
  UNION ALL SELECT 'shift', 'work_date', work_date FROM shift
),
c AS (
  SELECT table_name, column_name,
    CASE WHEN k IS NULL THEN 'null'
         WHEN trim(k) = '' THEN 'blank'
         WHEN regexp_full_match(k, '[0-9]{8}') AND try_strptime(k, '%Y%m%d') IS NOT NULL THEN 'valid'
         WHEN regexp_full_match(k, '[0-9]{6}00') AND try_strptime(substr(k, 1, 6) || '01', '%Y%m%d') IS NOT NULL THEN 'zero'
         ELSE 'invalid' END AS cls
  FROM v
)
SELECT table_name, column_name,
  COUNT(*) FILTER (WHERE cls = 'valid') AS valid_rows,
  COUNT(*) FILTER (WHERE cls = 'zero') AS day_zero_rows,
  COUNT(*) FILTER (WHERE cls = 'invalid') AS invalid_rows,
  COUNT(*) FILTER (WHERE cls = 'blank') AS blank_rows,
  COUNT(*) FILTER (WHERE cls = 'null') AS null_rows
FROM c GROUP BY 1, 2
