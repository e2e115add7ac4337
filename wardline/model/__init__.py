"""Preprocessing, training, persistence, scoring and evaluation for the readmission network."""
