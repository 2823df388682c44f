"""Maintenance jobs and summary reports for the result archive."""
