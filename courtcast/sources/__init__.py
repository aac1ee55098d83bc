"""Readers for landed files and writers for the tables that the jobs persist."""
