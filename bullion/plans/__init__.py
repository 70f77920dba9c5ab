"""Staging models, analytical tables and end-to-end jobs built from the operators."""
