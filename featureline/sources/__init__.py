"""Readers and writers: the input tables, the broker stream, the offline history,
online snapshots and the training and quarantine tables."""
