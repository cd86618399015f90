"""Batch jobs. Each takes a SparkSession and a book (directory or ``Sources``) and returns a DataFrame.

Most jobs have a companion ``.sql`` file of the same name that specifies the expected result in
plain SQL; see ``perilbook.specifications``.
"""
