"""Relational building blocks shared by the jobs in ``martlet.plans``."""
