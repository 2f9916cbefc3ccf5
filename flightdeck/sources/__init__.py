"""Readers: raw snapshot documents and archives, the airport list, staged CSV."""
