"""Operators that prepare LLM training data. The rest of the library does not depend on them.

``site_templates``      main-text extraction from web pages, removing per-site boilerplate
``language_id``         hierarchical language identification, starting with the language family
``quality_rules``       per-document rule violations and the filtering policies based on them
``quality_classifier``  model-based quality scoring
``jaccard_join``        near-duplicate document clustering
``passage_dedup``       passage-level deduplication across documents
``decontamination``     detection of documents that contain benchmark items
``mixing``              repetition counts that bring sources to their target mixture weights
``reply_trees``         selection of the best thread branches, formatted as conversations
``token_files``         entropy-coded files of token IDs
``queries``             entry points that run each operator on a directory of input tables
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need NumPy and Arrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
