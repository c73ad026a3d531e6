"""Sinks: keyed tables maintained batch by batch, feeds, exports and outboxes."""
