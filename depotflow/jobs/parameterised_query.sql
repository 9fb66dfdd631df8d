-- Deliveries of warehouse 5000 per customer from 1 through 18 December.
SELECT rtrim(customer) AS customer, COUNT(*) AS lines,
  CAST(COALESCE(SUM(out_qty), 0) AS DECIMAL(18,3)) AS qty, CAST(COALESCE(SUM(tot_amt), 0) AS DECIMAL(18,2)) AS tot_amt
FROM delivery_line
WHERE rtrim(out_whouse) = '5000' AND out_date BETWEEN '20241201' AND '20241218'
GROUP BY 1
