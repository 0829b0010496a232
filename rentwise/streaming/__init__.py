"""Continuously maintained tables fed by Structured Streaming."""
from rentwise.streaming.rental_stream import maintain_current_rentals

__all__ = ["maintain_current_rentals"]
