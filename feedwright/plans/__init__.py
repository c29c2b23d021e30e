"""Stateful jobs: the table store, staging, loading, replay and recovery."""
