"""Readers: every table is scanned with an explicit schema."""
