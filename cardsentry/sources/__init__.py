"""Readers for the source tables and topics, typed loaders and sinks."""
