"""Preparing a text corpus for language-model training: filtering, deduplication, mixing and packing.

The operators take a table of documents with an integer ``doc_id`` and a ``text``. A null text is treated as
empty, and any other columns are ignored or passed through, regardless of their names. Texts are never
truncated, and an empty input produces an empty result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle the package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
