"""Reusable distributed operators: dense surrogate keys, global running totals, connected components."""
