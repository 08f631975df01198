"""Schema-independent DataFrame operators of a dimensional model."""
