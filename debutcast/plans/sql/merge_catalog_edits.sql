WITH ${edited_catalog}
SELECT * FROM edited_catalog
