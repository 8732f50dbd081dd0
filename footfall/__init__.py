"""Reports, data loads and analyses for a shopping-mall loyalty programme, on Apache Spark."""

from footfall.periods import Period
from footfall.rules import DEFAULT_RULES, Correction, Rules
from footfall.sources.schemas import SchemaError
from footfall.sources.tables import Tables

__all__ = ["DEFAULT_RULES", "Correction", "Period", "Rules", "SchemaError", "Tables"]
