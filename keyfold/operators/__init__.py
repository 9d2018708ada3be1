"""DataFrame operators: keyed tables, merge-on-read histories, components, dense indexes."""
