"""Readers of landed tables and the typed, cleaned tables derived from them."""
