"""Classifier training and scoring on Spark."""
