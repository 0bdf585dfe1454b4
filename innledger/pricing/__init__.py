"""Booking price models and applications of their predictions."""
