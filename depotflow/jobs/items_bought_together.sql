-- Pairs of items on at least one in a thousand of all delivery slips.
WITH slips AS (SELECT DISTINCT out_no, rtrim(item_no) AS item_no FROM delivery_line WHERE rtrim(item_no) <> ''),
total AS (SELECT COUNT(DISTINCT out_no) AS n FROM slips),
items AS (SELECT item_no, COUNT(*) AS n FROM slips GROUP BY item_no),
pairs AS (
  SELECT a.item_no AS item_a, b.item_no AS item_b, COUNT(*) AS both_slips
  FROM slips a JOIN slips b ON a.out_no = b.out_no AND a.item_no < b.item_no GROUP BY 1, 2
)
SELECT item_a, item_b, both_slips, a.n AS a_slips, b.n AS b_slips,
  CAST(both_slips AS DOUBLE) / a.n AS a_to_b, CAST(both_slips AS DOUBLE) / b.n AS b_to_a,
  CAST(both_slips AS DOUBLE) * total.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN items a ON a.item_no = item_a JOIN items b ON b.item_no = item_b, total
WHERE both_slips * 1000 >= total.n
