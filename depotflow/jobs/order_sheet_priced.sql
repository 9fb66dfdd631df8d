-- The order sheet of 20241218 at each store's contract price and tax.
WITH cur AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY line ORDER BY reg_dt DESC) AS rn
    FROM order_line WHERE line IN (SELECT line FROM order_line WHERE date = '20241218')
  ) WHERE rn = 1 AND date = '20241218'
)
SELECT o.line, o.date, repair(s.full_name) AS full_name, rtrim(s.rechain_no) AS rechain_no,
  repair(p.full_name) AS rep_full_name, o.item_no, repair(i.full_name) AS item_full_name, o.qty, o.time,
  repair(o.remark) AS remark, o.out_date,
  CASE WHEN COALESCE(rtrim(s.contract_no) = '2', false)
       THEN CASE WHEN i.package_model_price = 0 THEN i.model_price ELSE i.package_model_price END
       ELSE CASE WHEN i.package_chain_price = 0 THEN i.chain_price ELSE i.package_chain_price END END AS item_price,
  CASE WHEN COALESCE(rtrim(s.contract_no) = '2', false)
       THEN CASE WHEN i.package_model_tax = 0 THEN i.model_tax ELSE i.package_model_tax END
       ELSE CASE WHEN i.package_chain_tax = 0 THEN i.chain_tax ELSE i.package_chain_tax END END AS item_tax,
  CASE WHEN rtrim(i.tax_type) = '1' THEN 'Tax' ELSE 'No Tax' END AS tax,
  CAST(ROUND(o.qty * (item_price + item_tax), 4) AS DECIMAL(18,4)) AS total
FROM cur o
JOIN store_account s ON rtrim(s.chain_no) = rtrim(o.chain_no)
JOIN store_account p ON rtrim(p.chain_no) = rtrim(s.rechain_no)
JOIN item_master i ON rtrim(i.item_no) = rtrim(o.item_no)
