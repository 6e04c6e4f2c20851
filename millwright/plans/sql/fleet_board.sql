-- The fleet after all input.
SELECT * EXCLUDE (as_of) FROM latest_by_cutoff WHERE NOT isfinite(as_of)
