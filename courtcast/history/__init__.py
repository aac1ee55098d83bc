"""Transformations from raw team logs to labelled games."""
