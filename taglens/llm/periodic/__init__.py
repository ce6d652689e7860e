"""Detect and collapse periodic runs: spans where a word sequence repeats consecutively."""

from taglens.llm.periodic.runs import collapse_runs, find_runs
from taglens.llm.periodic.tiles import RunRule

__all__ = ["RunRule", "collapse_runs", "find_runs"]
