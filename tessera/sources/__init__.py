"""Readers and writers: fixed-schema tables, text lines, key/value files."""
