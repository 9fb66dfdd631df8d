-- Distinct non-ASCII values of item_master full_name, unit and standard, with counts.
WITH v AS (
  SELECT 'full_name' AS column_name, full_name AS value FROM item_master
  UNION ALL SELECT 'unit', unit FROM item_master
  UNION ALL SELECT 'standard', standard FROM item_master
)
SELECT column_name, value, COUNT(*) AS occurrences
FROM v WHERE regexp_matches(value, '[^\x00-\x7F]')
GROUP BY 1, 2
