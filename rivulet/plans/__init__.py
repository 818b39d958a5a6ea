"""The registered jobs and reports: each takes (spark, root) and returns a DataFrame."""
