"""DataFrame operators of the shop data model, grouped by subject."""
