"""Readers and writers: the log topic, log files, recorded datasets and keyed tables."""
