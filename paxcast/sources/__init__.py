"""Readers and writers: movement tables, raw CSV exports and the prediction sink."""
