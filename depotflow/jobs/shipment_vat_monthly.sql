-- Invoiced tax against ten percent of taxable net sales, per store and month.
WITH lines AS (
  SELECT rtrim(customer) AS chain_no, rtrim(item_no) AS item_no, substr(out_date, 1, 6) AS ym, sub_amt AS sub, tax_amt AS tax
  FROM delivery_line
  WHERE regexp_full_match(out_date, '[0-9]{8}') AND try_strptime(out_date, '%Y%m%d') IS NOT NULL
  UNION ALL
  SELECT rtrim(chain), rtrim(item_no), substr(ret_date, 1, 6), -sub_amt, -tax_amt
  FROM return_line
  WHERE regexp_full_match(ret_date, '[0-9]{8}') AND try_strptime(ret_date, '%Y%m%d') IS NOT NULL
),
typed AS (
  SELECT l.*, COALESCE(rtrim(i.tax_type) = '1', false) AS taxable
  FROM lines l LEFT JOIN item_master i ON rtrim(i.item_no) = l.item_no
),
sums AS (
  SELECT chain_no, ym,
    CAST(COALESCE(SUM(sub) FILTER (WHERE taxable), 0) AS DECIMAL(18,2)) AS taxable_sub_amt,
    CAST(COALESCE(SUM(sub) FILTER (WHERE NOT taxable), 0) AS DECIMAL(18,2)) AS exempt_sub_amt,
    CAST(COALESCE(SUM(tax), 0) AS DECIMAL(18,2)) AS tax_amt
  FROM typed GROUP BY chain_no, ym
)
SELECT chain_no, ym, taxable_sub_amt, exempt_sub_amt, tax_amt,
  CAST(ROUND(taxable_sub_amt * 0.1, 2) AS DECIMAL(18,2)) AS expected_tax,
  CAST(tax_amt - ROUND(taxable_sub_amt * 0.1, 2) AS DECIMAL(18,2)) AS tax_gap
FROM sums
