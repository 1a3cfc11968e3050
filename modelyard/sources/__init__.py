"""Readers and writers: tables, CSV and text files, LIBSVM lines, run history, snapshots."""
