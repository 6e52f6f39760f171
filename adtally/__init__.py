"""Advertising campaign and site traffic analytics on Apache Spark."""

from adtally.periods import Lookback
from adtally.session import build_session

__all__ = ["Lookback", "build_session"]
