WITH ${hints}
SELECT * FROM hints
