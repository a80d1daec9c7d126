"""Incremental jobs that update stored tables without a full rebuild.

Each module provides an idempotent step that a scheduler runs against stored tables for every
batch, and a job that first bootstraps those tables if they are missing from the namespace.
"""
