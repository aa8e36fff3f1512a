"""Operators that prepare training text: fingerprints, token counts, de-duplication, filtering, clean-up."""
