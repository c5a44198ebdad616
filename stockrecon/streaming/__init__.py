"""Structured Streaming forms of the ingests and the report.

Each stream applies the batch rules to every micro-batch inside ``foreachBatch``,
against the stored state.  A micro-batch appends its rows as load ``batch-<id>`` and
skips rows an earlier attempt of the same batch already stored, so a batch replayed
after a failure ends with exactly what one attempt would have written.
"""
