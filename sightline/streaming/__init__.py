"""Structured Streaming jobs: continuous cleaning, daily counts and incremental workbook loads."""
