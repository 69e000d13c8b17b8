"""Experiment tracking and holdout evaluation for the playoff model."""
