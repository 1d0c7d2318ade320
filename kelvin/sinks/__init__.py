"""Writers for job results: files, key-value hashes, search indexes, relational tables, topics.

External systems are reached through a client factory called once per
partition on the executors, with bulk writes; keyed sinks always receive one
row per key, so replaying a batch rewrites the same values.
"""
