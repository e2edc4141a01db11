"""Rerunnable batch jobs that read stored input, apply operators and write their output."""
