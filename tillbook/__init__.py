"""Clean and analyze an online shop's order extracts with Spark."""

from tillbook.model import Shop
from tillbook.session import build_session

__all__ = ["Shop", "build_session"]
