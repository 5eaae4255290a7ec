"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents. Operators take and
return DataFrames; functions that take ``(spark, tables_dir)`` apply one to the
whole ``documents`` table of a folder.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Ship the code of Python tasks with each job, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
