"""Marketplace order analytics on Spark: order tables, reports, and two prediction models."""

from ordermill.session import build_session
from ordermill.sources.folder import Folder
from ordermill.sources.marketplace import Marketplace

__all__ = ["Folder", "Marketplace", "build_session"]
