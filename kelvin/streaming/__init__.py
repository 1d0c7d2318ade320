"""Structured Streaming forms of the keyed operators.

Stateful operators keep per-key state in the RocksDB state store through
``transformWithStateInPandas``; progress and state live under a checkpoint
in the cluster's shared checkpoint folder, so a stopped query resumes where
it left off without losing or repeating output.
"""
