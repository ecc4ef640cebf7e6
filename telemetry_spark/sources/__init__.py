"""Readers and validators of the raw inputs: the staff directory and the log lines."""
