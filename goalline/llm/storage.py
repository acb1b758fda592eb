"""Intermediate tables in the session's shared working folder."""

from __future__ import annotations

from goalline.session import written

__all__ = ["written"]
