"""Column expressions and vocabularies of the health export format."""

from pulseframe.functions import columns, vocab

__all__ = ["columns", "vocab"]
