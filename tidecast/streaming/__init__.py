"""Incremental maintenance of the daily history from arriving sales lines."""
