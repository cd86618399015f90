"""Accumulation of insured values by geography, building class and time."""
