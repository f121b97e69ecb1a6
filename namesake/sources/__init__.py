"""Readers and writers: input tables, raw files, workbooks, stored tables and databases."""
