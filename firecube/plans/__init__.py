"""The fire / weather warehouse and its jobs, built from the generic operators."""
