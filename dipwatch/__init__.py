"""Spark jobs that warn when a game publisher's share price is likely to fall 2% within three days."""

__version__ = "0.1.0"
