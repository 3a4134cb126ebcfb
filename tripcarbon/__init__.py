"""Carbon accounting for taxi trips on Apache Spark."""

from tripcarbon.domain import Limits, Years

__all__ = ["Limits", "Years"]
