"""Near-duplicate detection using a Chosen Path set similarity join on word shingles."""

from taglens.llm.chosen_path.join import near_duplicate_groups

__all__ = ["near_duplicate_groups"]
