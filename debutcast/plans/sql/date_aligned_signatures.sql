WITH ${signatures}
SELECT * EXCLUDE (scale_units) FROM signatures
