"""Multi-sport competition results on Spark: delivery cleaning, a normalised model,
key and reference checks, merges, fixed reports, analytics and streams."""
