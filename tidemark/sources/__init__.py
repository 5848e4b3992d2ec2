"""Readers of the landed tables and exchanged files, with their cleaning and quarantine rules."""
