"""Jobs over a landing folder: each takes (spark, root) and returns a DataFrame."""
