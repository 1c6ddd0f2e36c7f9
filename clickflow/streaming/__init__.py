"""Structured Streaming jobs: sources read as streams, micro-batch handlers
that apply the batch operators with carried state, and checkpointed runs."""
