"""Declarative table specs and the batch jobs built from the operators."""
