WITH ${edited_catalog}
SELECT product_id, c.title, list_sort(list_distinct(regexp_extract_all(lower(c.description), '[a-z0-9]+'))) AS terms,
       edit_id AS last_edit_id
FROM edited_catalog c LEFT JOIN last_edits USING (product_id)
WHERE len(terms) > 0
