"""Operators that turn a raw text corpus into training data for language models."""

from cartlake.runtime import pickle_module_by_value

pickle_module_by_value(__name__)
