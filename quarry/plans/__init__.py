"""The jobs over the shop's tables: each takes (spark, folder) and returns a DataFrame."""
