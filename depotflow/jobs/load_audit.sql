-- Rows extracted, loaded and rejected by the web-order, shipment and costed shipment loads.
WITH smap AS (
  SELECT chain_no FROM (SELECT rtrim(chain_no) AS chain_no FROM store_account ORDER BY 1 LIMIT 20)
),
web AS (
  SELECT o.date AS k
  FROM order_line o
  JOIN smap s ON s.chain_no = rtrim(o.chain_no)
  JOIN item_master i ON rtrim(i.item_no) = rtrim(o.item_no)
  WHERE o.channel = 'web' AND o.out_date > '20241100'
),
legs AS (
  SELECT out_date AS k, rtrim(customer) AS chain_no FROM delivery_line
  WHERE rtrim(out_gubun) <> '' AND out_date BETWEEN '20241001' AND '20241218'
  UNION ALL
  SELECT ret_date, rtrim(chain) FROM return_line
  WHERE rtrim(ret_no) <> '' AND ret_date BETWEEN '20241001' AND '20241218'
),
mapped AS (SELECT l.k FROM legs l JOIN smap s ON s.chain_no = l.chain_no),
counted AS (
  SELECT 'web_orders' AS job, COUNT(*) AS extracted,
    COUNT(*) FILTER (WHERE NOT (regexp_full_match(k, '[0-9]{8}') AND try_strptime(k, '%Y%m%d') IS NOT NULL)) AS rejected
  FROM web
  UNION ALL
  SELECT 'shipments', COUNT(*) FILTER (WHERE k >= '20241101'),
    COUNT(*) FILTER (WHERE k >= '20241101' AND NOT (regexp_full_match(k, '[0-9]{8}') AND try_strptime(k, '%Y%m%d') IS NOT NULL))
  FROM mapped
  UNION ALL
  SELECT 'shipments_costed', COUNT(*),
    COUNT(*) FILTER (WHERE NOT (regexp_full_match(k, '[0-9]{8}') AND try_strptime(k, '%Y%m%d') IS NOT NULL))
  FROM mapped
)
SELECT job, extracted, extracted - rejected AS loaded, rejected FROM counted
