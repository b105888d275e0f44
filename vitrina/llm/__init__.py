"""Operators for preparing texts, web captures and chats as training data.

Each module holds one operator with a general interface over DataFrames;
``vitrina.llm.jobs`` applies them to the tables of a corpus folder.
"""

import sys

from pyspark import cloudpickle

# Python workers get these modules with the tasks, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
