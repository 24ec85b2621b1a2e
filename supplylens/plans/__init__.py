"""Pipelines that answer the reconciliation and audit questions."""
