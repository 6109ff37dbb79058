"""Readers for landed inputs and parsers that map each source to canonical listings or reviews."""
