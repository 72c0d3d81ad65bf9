"""Operators for preparing large text collections as training data, with one query function each."""
