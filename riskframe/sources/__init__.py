"""Readers and writers for stays, scores, reports and fitted models."""
