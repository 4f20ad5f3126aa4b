"""Pure DataFrame operators. Each takes DataFrames (and settings) and returns a DataFrame."""
