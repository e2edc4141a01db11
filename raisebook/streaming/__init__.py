"""Streaming jobs that read the landing feeds and keep tables current between full refreshes.

Filings can arrive months late and must still be included, so no job sets a watermark. Each
micro-batch is written under its batch ID, and a batch replayed after a restart overwrites its
earlier attempt. Results are therefore independent of batch boundaries, arrival order and restarts.
"""
