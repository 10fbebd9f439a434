"""Standalone programs: read inputs, compute a report, publish it, exit non-zero on error.

Run them with ``spark-submit -m`` style launchers or ``python -m quarry.commands.<name>``.
"""
