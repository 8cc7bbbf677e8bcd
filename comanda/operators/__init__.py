"""Skew-resistant DataFrame operators. None of them shuffles all rows of a key to one task."""
