"""Readers for the landed inputs: typed readings, text files, topic records."""
