"""Dropout models: feature encoding, training, validation, tuning and scoring with MLlib."""
