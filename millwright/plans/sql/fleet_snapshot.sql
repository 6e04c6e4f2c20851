-- The fleet at noon on 30 March 2025.
SELECT * EXCLUDE (as_of) FROM latest_by_cutoff WHERE isfinite(as_of)
