WITH ${shape_rows}
SELECT * FROM shape_rows
