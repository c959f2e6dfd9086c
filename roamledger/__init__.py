"""Roaming usage reports, deals and settlement on Apache Spark."""

from roamledger.session import build_session
from roamledger.sources.store import Store

__all__ = ["Store", "build_session"]
