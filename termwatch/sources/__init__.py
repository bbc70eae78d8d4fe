"""Readers for source tables and input files, and storage for job output tables."""
