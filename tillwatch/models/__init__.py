"""Fitted pipeline stages: feature preprocessing, the isolation forest and the two classifiers."""
