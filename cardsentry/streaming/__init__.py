"""Structured Streaming jobs: rollups, ledger, velocity state, live scoring, rejects."""
