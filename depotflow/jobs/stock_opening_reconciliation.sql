-- Each month's computed closing quantity (recorded opening plus signed movements)
-- against the next month's recorded opening, per warehouse and item, for the
-- months 202401 to 202411.
WITH ledger AS (
  SELECT out_date AS move_date, rtrim(out_whouse) AS whouse_no, rtrim(item_no) AS item_no,
         CAST(-out_qty AS DECIMAL(18,3)) AS q
  FROM delivery_line
  UNION ALL
  SELECT ret_date, rtrim(ret_whouse), rtrim(item_no), ret_qty FROM return_line
  UNION ALL
  SELECT move_date, rtrim(whouse_no), rtrim(item_no),
         CAST(CASE WHEN rtrim(move_kind) = 'PR' THEN -qty ELSE qty END AS DECIMAL(18,3))
  FROM stock_move WHERE rtrim(move_kind) IN ('PI', 'PR', 'AD', 'TR')
  UNION ALL
  SELECT move_date, rtrim(from_whouse), rtrim(item_no), CAST(-qty AS DECIMAL(18,3))
  FROM stock_move WHERE rtrim(move_kind) = 'TR' AND COALESCE(rtrim(from_whouse), '') <> ''
),
opening AS (
  SELECT rtrim(whouse_no) AS whouse_no, rtrim(item_no) AS item_no, substr(condate, 1, 6) AS ym, mat_qty
  FROM opening_stock
  WHERE regexp_full_match(condate, '[0-9]{8}') AND substr(condate, 7, 2) = '00'
    AND TRY_CAST(substr(condate, 1, 4) AS INTEGER) >= 1
    AND TRY_CAST(substr(condate, 5, 2) AS INTEGER) BETWEEN 1 AND 12
),
posts AS (
  SELECT whouse_no, item_no, ym, mat_qty AS o, CAST(NULL AS DECIMAL(18,3)) AS m, CAST(NULL AS DECIMAL(18,3)) AS n
  FROM opening
  UNION ALL
  SELECT whouse_no, item_no, strftime(strptime(ym || '01', '%Y%m%d') - INTERVAL 1 MONTH, '%Y%m'), NULL, NULL, mat_qty
  FROM opening
  UNION ALL
  SELECT whouse_no, item_no, substr(move_date, 1, 6), NULL, q, NULL
  FROM ledger
  WHERE regexp_full_match(move_date, '[0-9]{8}') AND try_strptime(move_date, '%Y%m%d') IS NOT NULL
),
sums AS (
  SELECT whouse_no, item_no, ym, COALESCE(SUM(o), 0) AS o, COALESCE(SUM(m), 0) AS m, COALESCE(SUM(n), 0) AS n
  FROM posts WHERE ym BETWEEN '202401' AND '202411'
  GROUP BY 1, 2, 3
)
SELECT whouse_no, item_no, ym,
       CAST(o AS DECIMAL(18,3)) AS opening_qty,
       CAST(m AS DECIMAL(18,3)) AS movement_qty,
       CAST(o + m AS DECIMAL(18,3)) AS closing_qty,
       CAST(n AS DECIMAL(18,3)) AS next_opening_qty,
       CAST(n - o - m AS DECIMAL(18,3)) AS difference
FROM sums
