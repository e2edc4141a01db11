"""Readers for landing data, and readers and writers for the jobs' output tables and exports."""
