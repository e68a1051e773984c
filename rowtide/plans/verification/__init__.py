"""Replica-to-source reconciliation and change log integrity checks."""
