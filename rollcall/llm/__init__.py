"""Preparing text corpora for language-model training.

Each module holds one operator with a general DataFrame interface, and one query
function of ``(spark, tables_dir)`` that applies it to a whole table:

* ``main_text``: article text of web pages, by aligning pages of one host
* ``near_duplicates``: similarity join on word 5-grams by chosen paths
* ``token_counts``: token counts from distinct pre-tokens
* ``fingerprints``: consistent weighted sampling signatures
* ``byte_pairs``: byte-pair encoding and decoding with a pair index
* ``secret_scan``: credentials by pattern and by randomness tests
* ``vector_search``: exact top-k inner products
* ``repeated_passages``: removal of passages that occur earlier in the corpus
* ``source_mixing``: repeating or thinning sources to target weights
* ``toxicity``: a character n-gram classifier
* ``personal_data``: addresses, cards and phone numbers, by patterns and boosted trees
* ``conversation_tree``: conversations as a tree of shared beginnings
* ``collocations``: phrases that occur together more often than their parts explain
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# The functions that run on executors travel with each job, so this package has to be
# installed only where the driver program runs.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
