"""Readers for input tables and files, and result storage that lets interrupted runs resume."""
