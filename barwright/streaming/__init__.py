"""Structured Streaming versions of the incremental jobs.

Each micro-batch is reduced by itself and written as a batch-id partition,
which a replayed batch overwrites, so a restarted query continues without loss
or repeats.  A stream reads only the new rows and holds no state of its own:
bars may be corrected at any later date, so a running aggregate would have to
remember every bar for ever.  Readers merge the batches' results instead, and
``common.compact`` merges them into a snapshot from time to time.
"""
