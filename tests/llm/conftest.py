"""The operators' tests share the library's session."""

from __future__ import annotations

from tests.conftest import sf0001, sf001, spark

__all__ = ["sf0001", "sf001", "spark"]
