-- Receivable brought forward per store for December 2024 (day-zero key 20241200).
SELECT rtrim(chain_no) AS chain_no,
       CAST(SUM(chaamt - daeamt) AS DECIMAL(18,2)) AS junmisuamt
FROM ar_ledger
WHERE condate = '20241200'
GROUP BY rtrim(chain_no)
