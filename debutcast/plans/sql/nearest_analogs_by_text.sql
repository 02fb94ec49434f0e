WITH ${nearest_by_text}
SELECT * FROM found
