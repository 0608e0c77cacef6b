"""DataFrame operators: order queries, diagnostics, findings and workload analytics."""
