"""Reports that take DataFrames and return a DataFrame without modifying any table."""
