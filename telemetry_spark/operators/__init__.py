"""Metric operators over the stored tables: ``Tables -> DataFrame``."""
