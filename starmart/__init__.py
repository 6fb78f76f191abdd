"""Incremental star schemas and sales analytics on PySpark."""

from starmart.plans.gate import Gate
from starmart.plans.star import Star
from starmart.session import build_session
from starmart.sources.store import Store
from starmart.specs import ChangeFeed, Dimension, Fact, StarSchema, Summary

__all__ = [
    "ChangeFeed",
    "Dimension",
    "Fact",
    "Gate",
    "Star",
    "StarSchema",
    "Store",
    "Summary",
    "build_session",
]
