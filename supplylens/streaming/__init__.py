"""Incremental and streaming forms of the stock and shipment queries."""
