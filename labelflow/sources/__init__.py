"""Readers and writers: lab tables, capture files, CSV feature files, reports."""
