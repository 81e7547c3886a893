"""Readers for the medical records and writers for job outputs."""
