"""DataFrame-to-DataFrame transformations.

Device ids are heavily skewed: a placeholder id sent by many devices can account for a third of all
rows. Operators therefore pre-aggregate to at most one record per user per calendar day before
grouping or sorting by user, use `joins` to join on ids, and use `ordering` to sort large groups.
"""
