"""Load, store and analyse cloud API audit logs with Spark."""

from auditloom.session import build_session
from auditloom.sources.store import Store

__all__ = ["Store", "build_session"]
__version__ = "0.1.0"
