-- Items holding stock in a warehouse on 20241218 (the network snapshot's positive
-- closing quantity) with no delivery out of that warehouse on a valid day in the
-- 60 days before, with the last delivery day and the days since it.
WITH led AS (
SELECT 'delivery' AS move_source, out_no AS doc_no, out_date AS move_date, rtrim(out_whouse) AS whouse_no,
       rtrim(item_no) AS item_no, CAST(-out_qty AS DECIMAL(18,3)) AS signed_qty, CAST(-p_cost AS DECIMAL(18,2)) AS signed_amt
FROM delivery_line
UNION ALL
SELECT 'store_return', ret_no, ret_date, rtrim(ret_whouse), rtrim(item_no), ret_qty, p_cost FROM return_line
UNION ALL
SELECT CASE rtrim(move_kind) WHEN 'PI' THEN 'receipt' WHEN 'PR' THEN 'supplier_return'
                             WHEN 'AD' THEN 'adjust' WHEN 'TR' THEN 'transfer_in' END,
       move_no, move_date, rtrim(whouse_no), rtrim(item_no),
       CAST(CASE WHEN rtrim(move_kind) = 'PR' THEN -qty ELSE qty END AS DECIMAL(18,3)),
       CAST(CASE WHEN rtrim(move_kind) = 'PR' THEN -amt ELSE amt END AS DECIMAL(18,2))
FROM stock_move WHERE rtrim(move_kind) IN ('PI', 'PR', 'AD', 'TR')
UNION ALL
SELECT 'transfer_out', move_no, move_date, rtrim(from_whouse), rtrim(item_no),
       CAST(-qty AS DECIMAL(18,3)), CAST(-amt AS DECIMAL(18,2))
FROM stock_move WHERE rtrim(move_kind) = 'TR' AND COALESCE(rtrim(from_whouse), '') <> ''
),
rows AS (
  SELECT whouse_no, item_no, move_source, move_date, signed_qty AS q, signed_amt AS a
  FROM led WHERE move_date >= '20241200' AND move_date <= '20241218'
  UNION ALL
  SELECT rtrim(whouse_no), rtrim(item_no), 'opening', condate, mat_qty, mat_amt FROM opening_stock WHERE condate = '20241200'
),
kept AS (
  SELECT * FROM rows WHERE item_no IS NOT NULL AND item_no <> '' AND whouse_no IS NOT NULL
),
sums AS (
  SELECT whouse_no, item_no,
    CAST(SUM(CASE WHEN move_date < '20241218' THEN q ELSE 0 END) AS DECIMAL(18,3)) AS pres_qty,
    CAST(SUM(CASE WHEN move_date < '20241218' THEN a ELSE 0 END) AS DECIMAL(18,2)) AS pres_amt,
    CAST(SUM(CASE WHEN move_date = '20241218' AND move_source IN ('receipt', 'supplier_return', 'adjust', 'transfer_in') THEN q ELSE 0 END) AS DECIMAL(18,3)) AS ins_qty,
    CAST(SUM(CASE WHEN move_date = '20241218' AND move_source IN ('receipt', 'supplier_return', 'adjust', 'transfer_in') THEN a ELSE 0 END) AS DECIMAL(18,2)) AS ins_amt,
    CAST(SUM(CASE WHEN move_date = '20241218' AND move_source IN ('delivery', 'store_return', 'transfer_out') THEN -q ELSE 0 END) AS DECIMAL(18,3)) AS outs_qty,
    CAST(SUM(CASE WHEN move_date = '20241218' AND move_source IN ('delivery', 'store_return', 'transfer_out') THEN -a ELSE 0 END) AS DECIMAL(18,2)) AS outs_amt
  FROM kept  GROUP BY 1, 2
),
base AS (
  SELECT whouse_no, item_no, CAST(pres_qty + ins_qty - outs_qty AS DECIMAL(18,3)) AS closing_qty
  FROM sums
  WHERE (COALESCE(pres_qty <> 0, false) OR COALESCE(pres_amt <> 0, false) OR COALESCE(ins_qty <> 0, false)
      OR COALESCE(ins_amt <> 0, false) OR COALESCE(outs_qty <> 0, false) OR COALESCE(outs_amt <> 0, false))
    AND pres_amt + ins_qty - outs_qty IS NOT NULL
),
last_out AS (
  SELECT rtrim(out_whouse) AS whouse_no, rtrim(item_no) AS item_no, max(out_date) AS last_key
  FROM delivery_line
  WHERE regexp_full_match(out_date, '[0-9]{8}') AND try_strptime(out_date, '%Y%m%d') IS NOT NULL
    AND out_date <= '20241218'
  GROUP BY 1, 2
),
joined AS (
  SELECT b.whouse_no, b.item_no, b.closing_qty, CAST(strptime(l.last_key, '%Y%m%d') AS DATE) AS last_out_date
  FROM base b LEFT JOIN last_out l ON l.whouse_no = b.whouse_no AND l.item_no = b.item_no
  WHERE b.closing_qty > 0
)
SELECT whouse_no, item_no, closing_qty, last_out_date,
       CAST(date_diff('day', last_out_date, DATE '2024-12-18') AS INTEGER) AS idle_days_actual
FROM joined
WHERE last_out_date IS NULL OR last_out_date < DATE '2024-12-18' - INTERVAL 60 DAY
