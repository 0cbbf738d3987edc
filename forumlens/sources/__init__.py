"""Readers and writers: landed tables, CSV files, snapshot tables, collections."""
