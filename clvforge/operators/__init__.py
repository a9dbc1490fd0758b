"""Reusable table operators: cleaning, the customer profile, distributed ranking."""
