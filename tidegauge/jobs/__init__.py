"""Multi-step jobs that persist their output: CSV reports, uploads and incremental loads."""
