"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a documents table (``doc_id``, ``text`` and
any further columns); ``queries`` applies each to the tables of a data folder.

What these modules run in Python workers is sent along with each job, so that the
package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
