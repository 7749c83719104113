"""Streaming jobs. Each processes the files that have landed since its last run, updates its tables and returns.

Rerunning a job with the same ``output_dir`` resumes it, whether it finished cleanly or crashed. The ``sql`` folder
contains DuckDB reference queries for independently validating the final tables.
"""
