"""End-to-end studies on any labelled table: prepare balanced datasets, tune, evaluate, explain and report."""
