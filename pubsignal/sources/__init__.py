"""Readers and writers for the raw inputs and exports of the jobs."""
