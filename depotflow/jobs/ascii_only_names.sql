-- Item names with non-ASCII characters flagged and an ASCII-only form.
SELECT item_no, full_name,
  COALESCE(regexp_matches(full_name, '[^\x00-\x7F]'), false) AS has_non_ascii,
  regexp_replace(full_name, '[^\x00-\x7F]+', '', 'g') AS ascii_name
FROM item_master
