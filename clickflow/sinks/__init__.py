"""Sinks: the changes each store receives, and the Parquet tables that keep them.

A DataFrame step computes the changes of one micro-batch, one row per key.  The
tables keep them by batch id, so a replayed batch writes the same rows again.
"""
