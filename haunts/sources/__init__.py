"""Readers for input tables and log files, and writers for results."""
