"""Helpers for checking jobs against independent statements of their results."""
