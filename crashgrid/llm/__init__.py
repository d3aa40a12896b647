"""Operators that turn a raw text collection into training data."""
