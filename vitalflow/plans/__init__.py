"""Whole jobs: compositions of operators over landed tables, runnable per folder."""
