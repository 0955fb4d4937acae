"""Monthly taxi-trip analytics on Spark: ingest, clean, validate, publish and analyse."""

from tripmill.config import Rule, Settings, ShareGate
from tripmill.session import build_session
from tripmill.sources.files import Inbox
from tripmill.sources.warehouse import Warehouse

__all__ = ["Inbox", "Rule", "Settings", "ShareGate", "Warehouse", "build_session"]
