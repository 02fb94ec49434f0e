WITH ${term_counts}
SELECT * FROM catalog_weights
