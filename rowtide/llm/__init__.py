"""Text corpus preparation for language-model training.

``warc``             web archives: a deduplicating writer and a reader that recovers records from corrupt files
``licenses``         license detection using patience alignment against templates
``cross_entropy``    similarity to a target set, scored by the cross-entropy difference of two n-gram models
``secret_scan``      credential detection, using owner counts to filter out copied examples
``mixing``           temperature-weighted source mixing
``token_counts``     token counts, computed by tokenizing distinct pre-tokens
``language_id``      language identification using a subword classifier with calibrated rejection
``quality``          rule-based quality filtering of documents and their hosts
``decontamination``  benchmark contamination detection using spaced seeds
``simhash``          near-duplicate detection using bit-sliced fingerprint comparison
``queries``          entry points that run each of these on a directory of tables
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
