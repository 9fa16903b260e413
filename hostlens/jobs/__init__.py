"""Batch jobs: operators wired to their inputs and outputs. Every job is safe to rerun after an interruption."""
