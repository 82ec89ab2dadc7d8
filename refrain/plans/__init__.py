"""End-to-end jobs: each reads a folder of tables (or files) and returns a DataFrame."""
