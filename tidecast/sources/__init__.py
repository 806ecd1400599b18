"""Landed sources and written sinks."""
