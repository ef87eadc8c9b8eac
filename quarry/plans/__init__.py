"""Jobs bound to named input tables: each takes (spark, tables_dir) and returns a DataFrame."""
