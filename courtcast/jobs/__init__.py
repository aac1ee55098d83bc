"""Batch jobs that read input paths and write outputs. Each is safe to rerun if interrupted."""
