"""Reusable DataFrame transforms for the jobs in ``perilbook.plans``."""
