-- Net sales per store and month as known after each month in which rows arrived.
WITH rows AS (
  SELECT rtrim(customer) AS chain_no, out_date AS day, reg_dt, sub_amt AS amt FROM delivery_line WHERE rtrim(item_no) <> ''
  UNION ALL
  SELECT rtrim(chain), ret_date, reg_dt, -sub_amt FROM return_line WHERE rtrim(item_no) <> ''
),
changes AS (
  SELECT chain_no, substr(day, 1, 6) AS ym, greatest(substr(day, 1, 6), strftime(reg_dt, '%Y%m')) AS known_ym,
    COUNT(*) AS new_rows, COALESCE(SUM(amt), 0) AS change
  FROM rows WHERE regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT chain_no, ym, known_ym, new_rows, CAST(change AS DECIMAL(18,2)) AS change_amt,
  CAST(SUM(change) OVER (PARTITION BY chain_no, ym ORDER BY known_ym) AS DECIMAL(18,2)) AS known_amt
FROM changes
