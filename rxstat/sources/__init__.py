"""Readers for the stored tables, landing files and web pages."""
