"""Readers and writers: tables, landing folders, CSV reports and deal documents."""
