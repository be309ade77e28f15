"""Loading, auditing and exporting the star schema.

Every load is idempotent: it inserts missing rows and never updates existing ones.
"""
