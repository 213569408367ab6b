"""Housing market analytics on Spark: which city features explain a home builder's sales."""

from platmark.rules import Rules
from platmark.sources.store import Workspace
from platmark.sources.tables import Sources

__all__ = ["Rules", "Sources", "Workspace"]
