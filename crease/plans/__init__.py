"""Runnable jobs composed from the operators, one per published result."""
