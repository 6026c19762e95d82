"""Batch jobs that orchestrate operators and verified writes in dependency order."""
