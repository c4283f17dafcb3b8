"""Latency and process analytics for state-transition logs, on PySpark."""

from steplens.chain import DEFAULT_CHAIN, PROCESSING_SPAN, Chain, Span, Step

__all__ = ["DEFAULT_CHAIN", "PROCESSING_SPAN", "Chain", "Span", "Step"]
