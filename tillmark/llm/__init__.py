"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing.

Each operator selects only the columns it needs, such as ``doc_id`` and ``text``, and returns a
separate DataFrame, so other columns cannot cause name collisions. The corresponding ``drop_``,
``redact_`` or ``apply_`` function preserves all input columns, including extra ones. Nothing else
in the library imports this package.
"""
