-- Final net stock movement per warehouse and item after all movements have streamed in.
WITH led AS (
  SELECT rtrim(out_whouse) AS whouse_no, rtrim(item_no) AS item_no, -out_qty AS q, -p_cost AS a FROM delivery_line
  UNION ALL SELECT rtrim(ret_whouse), rtrim(item_no), ret_qty, p_cost FROM return_line
  UNION ALL SELECT rtrim(whouse_no), rtrim(item_no),
    CASE WHEN rtrim(move_kind) = 'PR' THEN -qty ELSE qty END, CASE WHEN rtrim(move_kind) = 'PR' THEN -amt ELSE amt END
  FROM stock_move WHERE rtrim(move_kind) IN ('PI', 'PR', 'AD', 'TR')
  UNION ALL SELECT rtrim(from_whouse), rtrim(item_no), -qty, -amt
  FROM stock_move WHERE rtrim(move_kind) = 'TR' AND COALESCE(rtrim(from_whouse), '') <> ''
)
SELECT whouse_no, item_no,
  CAST(COALESCE(SUM(q), 0) AS DECIMAL(18,3)) AS net_qty,
  CAST(COALESCE(SUM(a), 0) AS DECIMAL(18,2)) AS net_amt,
  COUNT(*) AS row_count
FROM led GROUP BY 1, 2
