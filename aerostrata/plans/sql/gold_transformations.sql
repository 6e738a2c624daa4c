SELECT *
FROM summary_totals
POSITIONAL JOIN delay_totals
