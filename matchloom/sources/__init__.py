"""Readers for input tables and raw text, and versioned storage for the tables that jobs modify."""
