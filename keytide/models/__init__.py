"""Small numerical models for stations, merchants and counters."""
