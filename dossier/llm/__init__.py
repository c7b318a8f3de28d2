"""Prepare a text corpus for language model training: filter, deduplicate, decontaminate, tokenize and pack.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless an operator states otherwise, null text
is treated as empty, empty input gives empty output, and extra columns are ignored or passed through unchanged,
regardless of name. Texts are not truncated; a task holds one Arrow batch in memory, plus working arrays for one
megabyte of text or for its longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with the tasks, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
