"""Preprocessing of documents, web pages and embeddings into language model training data.

Each module contains one DataFrame operator or a shared helper.
``queries`` applies the operators to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
