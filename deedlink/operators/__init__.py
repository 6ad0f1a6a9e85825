"""Generic DataFrame operators: relational helpers, size-checked lookups,
hot-key salting and order-dependent scans that stay parallel under skew."""
