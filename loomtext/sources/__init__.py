"""Readers and writers: files by extension, workbooks, databases, corpora."""
