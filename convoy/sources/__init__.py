"""Readers and writers: landed tables, raw API pages, the report table."""
