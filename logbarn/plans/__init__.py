"""Jobs over whole buckets and warehouses, composed from the operators."""
