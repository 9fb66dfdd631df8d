-- Final running balance per store after every ledger row has streamed in.
SELECT rtrim(chain_no) AS chain_no,
  CAST(COALESCE(SUM(chaamt), 0) AS DECIMAL(18,2)) AS debit_total,
  CAST(COALESCE(SUM(daeamt), 0) AS DECIMAL(18,2)) AS credit_total,
  CAST(COALESCE(SUM(chaamt), 0) - COALESCE(SUM(daeamt), 0) AS DECIMAL(18,2)) AS balance,
  COUNT(*) AS row_count,
  MAX(condate) AS last_condate
FROM ar_ledger GROUP BY 1
