-- Food charges in the ledger against goods delivered less returns, per store and month.
WITH rows AS (
  SELECT rtrim(customer) AS chain_no, out_date AS day, tot_amt AS delivered, NULL AS charged FROM delivery_line
  UNION ALL SELECT rtrim(chain), ret_date, -tot_amt, NULL FROM return_line
  UNION ALL SELECT rtrim(chain_no), condate, NULL, foodlineamt FROM ar_ledger
),
sums AS (
  SELECT chain_no, substr(day, 1, 6) AS ym, COALESCE(SUM(delivered), 0) AS d, COALESCE(SUM(charged), 0) AS c FROM rows
  WHERE regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL GROUP BY 1, 2
)
SELECT chain_no, ym, CAST(d AS DECIMAL(18,2)) AS delivered_amt, CAST(c AS DECIMAL(18,2)) AS charged_amt,
  CAST(c - d AS DECIMAL(18,2)) AS difference,
  CAST(SUM(c - d) OVER (PARTITION BY chain_no ORDER BY ym) AS DECIMAL(18,2)) AS running_difference
FROM sums
