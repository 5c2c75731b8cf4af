"""Corpus preparation for language-model training: filtering, deduplication, tokenisation, packing and sharding.

Every text operator takes a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- it returns one row per input row, and an empty result for empty input;
- null text is treated as empty, and each text is processed whole in a single task regardless of length, using about
  fifteen times its size in memory;
- ``doc_id`` may be null or duplicated, and nulls sort last;
- other columns are neither read nor returned, so they cannot cause name collisions.
"""

from jobloom.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
