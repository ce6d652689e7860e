"""Exact substring deduplication using a distributed, LCP-aware merge sort of suffixes."""

from taglens.llm.suffixes.repeats import remove_repeats

__all__ = ["remove_repeats"]
