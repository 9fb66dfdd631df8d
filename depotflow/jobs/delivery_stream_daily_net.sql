-- Final daily net sales per store; rows loaded on or after midnight UTC of the
-- eighth day after their business date are counted as late and not netted.
WITH rows AS (
  SELECT CAST(try_strptime(out_date, '%Y%m%d') AS DATE) AS day, rtrim(customer) AS chain_no, sub_amt AS amount, reg_dt
  FROM delivery_line WHERE regexp_full_match(out_date, '[0-9]{8}') AND try_strptime(out_date, '%Y%m%d') IS NOT NULL
  UNION ALL
  SELECT CAST(try_strptime(ret_date, '%Y%m%d') AS DATE), rtrim(chain), -sub_amt, reg_dt
  FROM return_line WHERE regexp_full_match(ret_date, '[0-9]{8}') AND try_strptime(ret_date, '%Y%m%d') IS NOT NULL
),
flagged AS (
  SELECT *, epoch(reg_dt) < epoch(CAST(day AS TIMESTAMP) + INTERVAL 8 DAY) AS on_time FROM rows
)
SELECT day, chain_no,
  CAST(COALESCE(SUM(amount) FILTER (WHERE on_time), 0) AS DECIMAL(18,2)) AS net_sub_amt,
  COUNT(*) FILTER (WHERE on_time) AS line_count,
  COUNT(*) FILTER (WHERE NOT on_time) AS late_count
FROM flagged GROUP BY 1, 2
