"""End-to-end jobs: each reads landed tables from a folder and returns a DataFrame."""
