"""Batch jobs: each reads its inputs, chains operators and publishes tables."""
