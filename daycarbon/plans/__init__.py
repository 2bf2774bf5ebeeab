"""Compositions of operators into the model's tables and its published jobs."""
