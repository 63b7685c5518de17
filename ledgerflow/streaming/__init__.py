"""Arriving transaction files: parsing, live balances and recent history."""
