"""End-to-end jobs: the forecast workflow, run-option validation and per-table jobs."""
