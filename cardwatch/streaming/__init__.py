"""Continuous detection from a transaction stream, with state that survives restarts."""
