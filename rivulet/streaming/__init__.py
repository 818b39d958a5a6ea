"""Structured Streaming jobs: stateful flag repair, log cleaning and change capture."""
