"""Batch jobs that write reports, quarantine invalid rows and maintain tables.

Every job is idempotent: rerunning it, even after an interruption, produces the same output.
"""
