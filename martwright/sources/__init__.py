"""Readers for declared tables and writers that publish results atomically."""
