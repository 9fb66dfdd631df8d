-- Every stock movement as signed rows per warehouse side.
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
