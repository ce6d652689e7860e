"""Text scoring with a class-based bigram model (Brown et al., 1992)."""

from taglens.llm.class_model.model import ClassBigramModel

__all__ = ["ClassBigramModel"]
