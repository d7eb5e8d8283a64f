"""Operators for preparing text corpora: each module is one operator and its ready-to-run job."""
