-- Shipment leg rows in range whose date key is not a real date.
WITH legs AS (
  SELECT 'delivery' AS leg, out_date AS date_key, rtrim(customer) AS chain_no, rtrim(item_no) AS item_no, out_qty AS qty
  FROM delivery_line WHERE rtrim(out_gubun) <> '' AND out_date BETWEEN '20241001' AND '20241218'
  UNION ALL
  SELECT 'return', ret_date, rtrim(chain), rtrim(item_no), ret_qty
  FROM return_line WHERE rtrim(ret_no) <> '' AND ret_date BETWEEN '20241001' AND '20241218'
  UNION ALL
  SELECT 'transfer', move_date, NULL, rtrim(item_no), qty
  FROM stock_move WHERE rtrim(move_kind) = 'TR' AND rtrim(move_date) <> '' AND move_date BETWEEN '20241001' AND '20241218'
)
SELECT leg, date_key, chain_no, item_no, qty, 'invalid_date' AS reason
FROM legs
WHERE NOT (regexp_full_match(date_key, '[0-9]{8}') AND try_strptime(date_key, '%Y%m%d') IS NOT NULL)
