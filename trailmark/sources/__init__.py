"""Readers and writers for input tables, raw JSON directories, stored tables, feeds and scratch space."""
