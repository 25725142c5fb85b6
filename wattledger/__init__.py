"""Monitoring of power-generation fleets on Spark: fetch, clean, load, report and analyse."""

from wattledger.rules import DEFAULT_RULES, Rules
from wattledger.sources.store import Store

__all__ = ["DEFAULT_RULES", "Rules", "Store"]
