"""Standard reports, implemented as DataFrame transformations.

They use the raw tables: duplicates and restatements are included, names are matched exactly, and
null keys form their own group. For reports on deduplicated series, see ``epitally.trends``.
"""
