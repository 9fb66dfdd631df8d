-- Periods over which each item was billed at one price, per price list.
WITH lines AS (
  SELECT DISTINCT out_no, out_seq, rtrim(customer) AS chain_no, rtrim(item_no) AS item_no, out_date, sub_amt, out_qty
  FROM delivery_line
  WHERE regexp_full_match(out_date, '[0-9]{8}') AND try_strptime(out_date, '%Y%m%d') IS NOT NULL
    AND rtrim(item_no) <> '' AND sub_amt IS NOT NULL AND out_qty > 0
),
priced AS (
  SELECT item_no, CASE WHEN rtrim(s.contract_no) = '2' THEN 'model' ELSE 'chain' END AS price_list,
    CAST(strptime(out_date, '%Y%m%d') AS DATE) AS day,
    CAST(sub_amt * 1000 AS HUGEINT) AS a, CAST(out_qty * 1000 AS HUGEINT) AS q,
    sign(a) * ((2 * abs(a) + q) // (2 * q)) AS price
  FROM lines l LEFT JOIN store_account s ON rtrim(s.chain_no) = l.chain_no
),
counted AS (SELECT item_no, price_list, day, price, COUNT(*) AS n FROM priced GROUP BY ALL),
days AS (
  SELECT item_no, price_list, day, SUM(n) AS n, arg_max(price, n * 1000000000000 + price) AS price FROM counted GROUP BY 1, 2, 3
),
marked AS (
  SELECT *, price IS DISTINCT FROM lag(price) OVER w AS starts FROM days WINDOW w AS (PARTITION BY item_no, price_list ORDER BY day)
),
numbered AS (
  SELECT *, COUNT(*) FILTER (WHERE starts) OVER (PARTITION BY item_no, price_list ORDER BY day) AS period FROM marked
),
periods AS (SELECT item_no, price_list, period, MIN(day) AS valid_from, any_value(price) AS price, SUM(n) AS lines FROM numbered GROUP BY 1, 2, 3)
SELECT item_no, price_list, valid_from,
  CAST(lead(valid_from) OVER (PARTITION BY item_no, price_list ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to,
  CAST(price AS DECIMAL(18,2)) AS price, CAST(lines AS BIGINT) AS lines
FROM periods
