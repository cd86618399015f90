"""The monthly exposure report, its history, and its component datasets."""
