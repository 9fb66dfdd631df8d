-- Share of delivered quantity returned per item and month, half-up to 4 places.
WITH lines AS (
  SELECT rtrim(item_no) AS item_no, substr(out_date, 1, 6) AS ym, out_qty AS qty, 1 AS d
  FROM delivery_line
  WHERE regexp_full_match(out_date, '[0-9]{8}') AND try_strptime(out_date, '%Y%m%d') IS NOT NULL
  UNION ALL
  SELECT rtrim(item_no), substr(ret_date, 1, 6), ret_qty, 0
  FROM return_line
  WHERE regexp_full_match(ret_date, '[0-9]{8}') AND try_strptime(ret_date, '%Y%m%d') IS NOT NULL
),
sums AS (
  SELECT item_no, ym,
    CAST(COALESCE(SUM(qty) FILTER (WHERE d = 1), 0) AS DECIMAL(18,3)) AS delivered_qty,
    CAST(COALESCE(SUM(qty) FILTER (WHERE d = 0), 0) AS DECIMAL(18,3)) AS returned_qty
  FROM lines WHERE item_no <> '' GROUP BY item_no, ym
),
scaled AS (
  SELECT *, CAST(returned_qty * 1000 AS HUGEINT) AS a, CAST(delivered_qty * 1000 AS HUGEINT) AS b FROM sums
)
SELECT item_no, ym, delivered_qty, returned_qty,
  CASE WHEN b > 0 THEN
    CAST(sign(a) * ((2 * abs(a) * 10000 + b) // (2 * b)) AS DECIMAL(38,0)) / 10000
  END::DECIMAL(18,4) AS return_rate
FROM scaled
