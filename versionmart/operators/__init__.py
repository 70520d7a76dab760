"""DataFrame operators: snapshots, history, inspection, dimensions, mart and audits."""
