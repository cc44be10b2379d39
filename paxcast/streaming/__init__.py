"""Structured Streaming jobs: running outcome counts, hourly passengers, continuous featurizing and scoring.

Each job reads movement files as they land in a folder, keeps its progress (and state)
in a checkpoint folder, and writes its output exactly once, so a stop and restart at any
point neither loses nor repeats a row.
"""
