"""Similarity searches between two sets of keys, each expressed as equi-joins."""
