"""Jobs: each takes (spark, folder of input datasets) and returns the DataFrame it produces."""
