"""Readers and writers: input tables, archive files and stored stage results."""
