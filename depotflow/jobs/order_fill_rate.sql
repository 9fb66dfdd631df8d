-- Ordered (current lines) against delivered quantity per requested day, store and item.
WITH cur AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY line ORDER BY reg_dt DESC) AS rn FROM order_line) WHERE rn = 1
),
o AS (
  SELECT out_date AS day, rtrim(chain_no) AS chain_no, rtrim(item_no) AS item_no, SUM(qty) AS ordered_qty
  FROM cur WHERE regexp_full_match(out_date, '[0-9]{8}') AND try_strptime(out_date, '%Y%m%d') IS NOT NULL
  GROUP BY 1, 2, 3
),
d AS (
  SELECT out_date AS day, rtrim(customer) AS chain_no, rtrim(item_no) AS item_no, SUM(out_qty) AS delivered_qty
  FROM delivery_line WHERE regexp_full_match(out_date, '[0-9]{8}') AND try_strptime(out_date, '%Y%m%d') IS NOT NULL
  GROUP BY 1, 2, 3
),
j AS (
  SELECT COALESCE(o.day, d.day) AS day, COALESCE(o.chain_no, d.chain_no) AS chain_no, COALESCE(o.item_no, d.item_no) AS item_no,
    CAST(COALESCE(o.ordered_qty, 0) AS DECIMAL(18,3)) AS ordered_qty,
    CAST(COALESCE(d.delivered_qty, 0) AS DECIMAL(18,3)) AS delivered_qty
  FROM o FULL JOIN d ON o.day = d.day AND o.chain_no = d.chain_no AND o.item_no = d.item_no
),
s AS (SELECT *, CAST(delivered_qty * 1000 AS HUGEINT) AS a, CAST(ordered_qty * 1000 AS HUGEINT) AS b FROM j)
SELECT day, chain_no, item_no, ordered_qty, delivered_qty,
  CASE WHEN b > 0 THEN CAST(CAST(sign(a) * ((2 * abs(a) * 10000 + b) // (2 * b)) AS DECIMAL(38,0)) / 10000 AS DECIMAL(18,4)) END AS fill_rate
FROM s
