"""Column builders shared by every operator: money, time and revenue metrics.

Each business rule is written once here as a ``Column`` expression so that marts,
reports and models cannot drift apart.
"""
