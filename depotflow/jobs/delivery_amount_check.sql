-- Lines with missing amounts, a total that is not net plus tax, or a negative quantity.
WITH lines AS (
  SELECT 'delivery' AS source, out_no AS doc_no, out_date AS date_key, item_no, out_qty AS qty, sub_amt, tax_amt, tot_amt
  FROM delivery_line
  UNION ALL
  SELECT 'return', ret_no, ret_date, item_no, ret_qty, sub_amt, tax_amt, tot_amt FROM return_line
)
SELECT *, CASE WHEN sub_amt IS NULL OR tax_amt IS NULL OR tot_amt IS NULL THEN 'missing_amount'
               WHEN tot_amt <> sub_amt + tax_amt THEN 'total_mismatch'
               WHEN qty < 0 THEN 'negative_quantity' END AS reason
FROM lines
WHERE reason IS NOT NULL
