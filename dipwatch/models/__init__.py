"""Persistence, scoring, training and evaluation of stacked classifiers."""
