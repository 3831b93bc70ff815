"""Structured Streaming versions of the archive load, load counts and CSV quarantine.

Each stream checkpoints its progress and writes through ``foreachBatch`` into
outputs that a replayed batch overwrites rather than extends, so a stream
stopped at any point and restarted from its checkpoint ends with exactly the
result of one uninterrupted run.
"""
