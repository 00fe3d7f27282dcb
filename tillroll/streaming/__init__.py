"""Continuous loading of landed tables on Structured Streaming, with aggregates
and the corrected sales history kept current as rows land."""

from tillroll.streaming.line_stream import (
    AGGREGATES,
    LineStream,
    landed_stream,
)
from tillroll.streaming.sales_history import SalesHistory

__all__ = ["AGGREGATES", "LineStream", "SalesHistory", "landed_stream"]
