"""Streaming jobs that incrementally update tables as ledger entries and valuations arrive.

Each job stores its tables and streaming checkpoint in ``output_dir``. When rerun with the same
folder, it processes only newly arrived files, without losing or duplicating rows.
"""
