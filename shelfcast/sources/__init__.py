"""Readers and writers: dataset folders, archives, CSV and JSON files."""
