"""Inputs: raw tables, file-backed topics, bulk archives and station pages."""
