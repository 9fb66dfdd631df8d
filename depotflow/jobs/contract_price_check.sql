-- Deliveries billed above and below the contract price, per store and month.
WITH priced AS (
  SELECT rtrim(d.customer) AS chain_no, substr(d.out_date, 1, 6) AS ym,
    d.sub_amt - d.out_qty * CASE
      WHEN s.chain_no IS NULL THEN NULL
      WHEN COALESCE(rtrim(s.contract_no) = '2', false)
      THEN CASE WHEN i.package_model_price = 0 THEN i.model_price ELSE i.package_model_price END
      ELSE CASE WHEN i.package_chain_price = 0 THEN i.chain_price ELSE i.package_chain_price END END AS diff
  FROM delivery_line d
  LEFT JOIN store_account s ON rtrim(s.chain_no) = rtrim(d.customer)
  LEFT JOIN item_master i ON rtrim(i.item_no) = rtrim(d.item_no)
  WHERE regexp_full_match(d.out_date, '[0-9]{8}') AND try_strptime(d.out_date, '%Y%m%d') IS NOT NULL
)
SELECT chain_no, ym, COUNT(*) AS lines, COUNT(*) FILTER (WHERE diff IS NULL) AS unpriced_lines,
  COUNT(*) FILTER (WHERE diff >= 1) AS over_lines,
  CAST(ROUND(COALESCE(SUM(diff) FILTER (WHERE diff >= 1), 0), 2) AS DECIMAL(18,2)) AS over_amt,
  COUNT(*) FILTER (WHERE diff <= -1) AS under_lines,
  CAST(ROUND(COALESCE(SUM(diff) FILTER (WHERE diff <= -1), 0), 2) AS DECIMAL(18,2)) AS under_amt
FROM priced GROUP BY chain_no, ym
