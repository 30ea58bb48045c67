"""Readers for the shop's tables and raw CSV landings, and table sinks."""
